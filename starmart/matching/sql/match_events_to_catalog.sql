SELECT ts, user_id, session_id, page, artist, song, song_id, artist_id, title IS NOT NULL AS matched
FROM staged_events LEFT JOIN staged_songs ON artist = artist_name AND song = title
