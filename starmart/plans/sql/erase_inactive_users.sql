SELECT user_id, max(ts) AS last_ts, count(*) AS event_rows, coalesce(any_value(plays), 0) AS songplay_rows,
       count(DISTINCT [first_name, last_name, gender, level]) AS user_rows
FROM staged_events
LEFT JOIN (SELECT user_id, count(*) AS plays FROM ${star/songplay_rows} GROUP BY user_id) USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING last_ts IS NULL OR last_ts < epoch_ms(TIMESTAMP '2024-12-01')
