WITH accepted AS MATERIALIZED (
    SELECT file_path, line_no, page, user_id FROM ${sources/log_records}
    QUALIFY count(reason) OVER (PARTITION BY delivery_date) = 0
), bodies AS MATERIALIZED (FROM accepted JOIN log_lines USING (file_path, line_no))
SELECT delivery_date, app_build, offline, context_page, count(*) AS event_rows,
       count(*) FILTER (page = 'NextSong') AS play_rows, count(DISTINCT user_id) AS users
FROM (
    SELECT delivery_date, page, user_id, body ->> '$.appBuild' AS app_build, body ->> '$.offline' AS offline,
           body ->> '$.context.page' AS context_page
    FROM bodies
    UNION ALL SELECT delivery_date, page, user_id, NULL, NULL, NULL FROM staged_events
)
GROUP BY ALL
