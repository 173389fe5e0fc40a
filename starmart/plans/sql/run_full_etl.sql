WITH version_events AS (SELECT 'after' AS version, * FROM ${sources/loaded_events}),
     version_songs AS (SELECT 'after' AS version, * FROM ${sources/loaded_songs})
SELECT table_name, row_count, key_count FROM ${plans/table_sizes} WHERE version = 'after'
