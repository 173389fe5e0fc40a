SELECT location, (row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist_id))::INTEGER AS place,
       artist_id, plays, plays / sum(plays) OVER (PARTITION BY location) AS share,
       share / (sum(plays) OVER (PARTITION BY artist_id) / sum(plays) OVER ()) AS lift
FROM (SELECT location, artist_id, count(*) AS plays FROM ${star/songplay_rows} WHERE location IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
