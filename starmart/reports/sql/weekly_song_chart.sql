WITH chart AS (
    SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id))::INTEGER AS place,
           song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM (SELECT *, date_trunc('week', moment)::DATE AS week_start FROM ${star/songplay_rows})
    GROUP BY week_start, song_id
    QUALIFY place <= 100
)
SELECT chart.*, earlier.place AS previous_place
FROM chart LEFT JOIN chart AS earlier ON earlier.song_id = chart.song_id AND earlier.week_start = chart.week_start - 7
