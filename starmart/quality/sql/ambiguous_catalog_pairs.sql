SELECT *, plays * (candidates - 1) AS extra_rows
FROM (
    SELECT artist_name, title, count(DISTINCT (song_id, artist_id)) AS candidates,
           (SELECT count(*) FROM ${star/distinct_plays} WHERE artist = artist_name AND song = title) AS plays
    FROM staged_songs
    WHERE artist_name || title || song_id || artist_id IS NOT NULL
    GROUP BY artist_name, title
)
WHERE candidates > 1
