SELECT hour_start, requests, errors, sum(errors) OVER past / sum(requests) OVER past AS baseline_rate,
       coalesce(errors >= 3 AND errors * sum(requests) OVER past > 3 * requests * sum(errors) OVER past, false) AS spike
FROM (
    SELECT date_trunc('hour', moment) AS hour_start, count(*) AS requests, count(*) FILTER (status >= 400) AS errors
    FROM ${star/distinct_requests}
    WHERE ts IS NOT NULL AND status IS NOT NULL
    GROUP BY hour_start
)
WINDOW past AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
