-- All columns but the generated key.
SELECT DISTINCT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM (FROM staged_events UNION ALL FROM ${sources/loaded_events})
JOIN (FROM staged_songs UNION ALL FROM ${sources/loaded_songs}) ON artist = artist_name AND song = title
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL AND song_id || artist_id IS NOT NULL
