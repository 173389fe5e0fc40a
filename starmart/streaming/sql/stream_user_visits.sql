WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM ${star/distinct_requests}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS requests,
       count(*) FILTER (page = 'NextSong') AS plays
FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM paused)
GROUP BY user_id, visit_no
