SELECT artist, song, count(*) AS plays
FROM ${star/distinct_plays} ANTI JOIN staged_songs ON artist = artist_name AND song = title
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
