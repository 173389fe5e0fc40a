WITH version_events AS (
    SELECT unnest(['before', 'after']) AS version, * FROM staged_events
    UNION ALL SELECT 'after', * FROM ${sources/loaded_events}
), version_songs AS (
    SELECT unnest(['before', 'after']) AS version, * FROM staged_songs
    UNION ALL SELECT 'after', * FROM ${sources/loaded_songs}
)
SELECT table_name, max(row_count) FILTER (version = 'before') AS rows_before,
       max(row_count) FILTER (version = 'after') - rows_before AS rows_added
FROM ${plans/table_sizes}
GROUP BY table_name
