-- 'before' holds the staged rows delivered before 2025 and 'after' all of them.
WITH version_events AS (
    SELECT 'before' AS version, * FROM staged_events WHERE delivery_date < DATE '2025-01-01'
    UNION ALL SELECT 'after', * FROM staged_events
), version_songs AS (
    SELECT 'before' AS version, * FROM staged_songs WHERE delivery_date < DATE '2025-01-01'
    UNION ALL SELECT 'after', * FROM staged_songs
)
SELECT * FROM ${plans/table_sizes}
