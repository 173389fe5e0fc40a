SELECT * FROM ${star/distinct_requests} WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
