SELECT table_name, max(row_count) FILTER (version = 'before') AS rows_before,
       max(row_count) FILTER (version = 'after') AS rows_after, max(key_count) FILTER (version = 'after') AS keys_after
FROM ${plans/staged_sizes}
WHERE table_name NOT LIKE 'staging%'
GROUP BY table_name
