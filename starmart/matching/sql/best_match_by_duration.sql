SELECT DISTINCT ON (play_no) ts, user_id, session_id, item_in_session, song_id, artist_id,
       abs(length - duration)::BIGINT AS length_gap
FROM (SELECT *, row_number() OVER () AS play_no FROM ${star/distinct_plays})
JOIN staged_songs ON artist = artist_name AND song = title AND song_id || artist_id IS NOT NULL
ORDER BY length_gap NULLS LAST, song_id, artist_id
