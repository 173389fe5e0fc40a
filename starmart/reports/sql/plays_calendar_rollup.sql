SELECT grain, period_start, grouping(level) = 1 AS all_levels, level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([moment, date_trunc('month', moment), date_trunc('year', moment), NULL])::DATE AS period_start
    FROM ${star/songplay_rows}
)
GROUP BY grain, period_start, ROLLUP (level)
