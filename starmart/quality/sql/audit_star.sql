-- A star built from some of the staged rows is a part of the star built from all of them.
SELECT table_name, max(row_count) FILTER (version = 'before') AS stored_rows,
       max(row_count) FILTER (version = 'after') - stored_rows AS missing_rows, 0::BIGINT AS surplus_rows
FROM ${plans/staged_sizes}
WHERE table_name NOT LIKE 'staging%'
GROUP BY table_name
