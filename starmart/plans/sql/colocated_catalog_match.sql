SELECT artist, count(*) AS pairs, count(DISTINCT song_id) AS song_ids, count(DISTINCT user_id) AS listeners
FROM staged_events JOIN staged_songs ON artist = artist_name AND song = title
WHERE page = 'NextSong'
GROUP BY artist
