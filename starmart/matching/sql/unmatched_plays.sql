SELECT ts, user_id, session_id, artist, song, length, delivery_date
FROM staged_events ANTI JOIN staged_songs ON artist = artist_name AND song = title
WHERE page = 'NextSong'
