WITH cells AS (
    SELECT 'staged_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staged_songs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_songs) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'staged_events' AS table_name, column_name, column_type FROM (DESCRIBE staged_events)
    UNION ALL SELECT 'staged_songs', column_name, column_type FROM (DESCRIBE staged_songs)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       (max(strlen(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_bytes
FROM declared LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
WHERE column_name <> 'delivery_date'
GROUP BY ALL
