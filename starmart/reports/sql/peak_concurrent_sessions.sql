WITH spans AS (
    SELECT moment::DATE AS event_date, min(ts) AS opened, max(ts) AS closed
    FROM ${star/distinct_requests}
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, session_id, event_date
)
SELECT DISTINCT ON (event_date) event_date, count(*) AS sessions,
       count(*) FILTER (peak_ts BETWEEN opened AND closed) AS peak_sessions, peak_ts
FROM (SELECT DISTINCT event_date, opened AS peak_ts FROM spans) JOIN spans USING (event_date)
GROUP BY event_date, peak_ts
ORDER BY peak_sessions DESC, peak_ts
