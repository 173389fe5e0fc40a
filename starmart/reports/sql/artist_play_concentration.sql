SELECT artist_id, plays, row_number() OVER ranking AS place,
       sum(plays) OVER ranking / nullif(sum(plays) OVER (), 0) AS cumulative_share
FROM (
    SELECT artist_id, count(song_id) AS plays
    FROM (SELECT DISTINCT artist_id FROM staged_songs WHERE artist_id IS NOT NULL)
    LEFT JOIN ${star/songplay_rows} USING (artist_id)
    GROUP BY artist_id
)
WINDOW ranking AS (ORDER BY plays DESC, artist_id)
