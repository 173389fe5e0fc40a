-- A feed's early files load in run 1 unless one is bad, its others in run 2 unless one is bad, and good ones by run 3.
WITH events AS MATERIALIZED (FROM ${sources/log_records}), songs AS MATERIALIZED (FROM ${sources/catalog_records}),
files AS (
    SELECT table_name, file_path, min(delivery_date) < DATE '2025-02-04' AS is_early, count(reason) > 0 AS is_bad
    FROM (SELECT 'staging_events' AS table_name, file_path, delivery_date, reason FROM events
          UNION ALL SELECT 'staging_events', file_path, delivery_date, NULL FROM log_lines
          UNION ALL SELECT 'staging_songs', file_path, delivery_date, reason FROM songs)
    GROUP BY ALL
), loads AS MATERIALIZED (
    SELECT table_name, file_path,
           CASE WHEN is_early AND NOT bool_or(is_early AND is_bad) OVER feed THEN 1
                WHEN NOT bool_or(is_bad) OVER feed THEN 2 WHEN NOT is_bad THEN 3 END AS loaded_in
    FROM files WINDOW feed AS (PARTITION BY table_name)
), version_events AS (
    SELECT unnest(range(loaded_in, 4))::VARCHAR AS version, events.*
    FROM events JOIN loads USING (file_path) WHERE table_name = 'staging_events'
), version_songs AS (
    SELECT unnest(range(loaded_in, 4))::VARCHAR AS version, song_id, title, artist_id, artist_name, artist_location, year,
           COLUMNS('duration|itude')::DECIMAL(18, 0)
    FROM songs JOIN loads USING (file_path) WHERE table_name = 'staging_songs'
), sizes AS MATERIALIZED (FROM ${plans/table_sizes})
SELECT run_no, table_name, coalesce(max(row_count) FILTER (version = run_no::VARCHAR), 0) AS row_count,
       CASE WHEN table_name LIKE 'staging%'
            THEN (SELECT count(*) FROM loads WHERE loads.table_name = runs.table_name AND loaded_in = run_no)
       END AS files_loaded
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM sizes) AS runs
GROUP BY run_no, table_name
