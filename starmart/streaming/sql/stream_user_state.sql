SELECT user_id, first(level ORDER BY ts DESC, level DESC) FILTER (level IS NOT NULL) AS level, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) AS rows_seen, count(*) FILTER (page = 'NextSong') AS play_rows
FROM staged_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
