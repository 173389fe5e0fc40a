SELECT run_no, table_name, run_no * once AS row_count,
       CASE WHEN table_name = 'songplays' AND once > 0 THEN run_no * once - 1 END AS max_id
FROM (SELECT unnest([1, 2]) AS run_no, table_name, row_count AS once FROM ${plans/staged_sizes} WHERE version = 'after')
