SELECT table_name, CASE WHEN table_name IN ('songplays', 'users') THEN 1 ELSE 2 END AS written_by_run, row_count
FROM ${plans/staged_sizes}
WHERE version = 'after' AND table_name NOT LIKE 'staging%'
