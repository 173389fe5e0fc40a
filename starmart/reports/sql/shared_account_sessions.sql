WITH stays AS (
    SELECT user_id, moment::DATE AS event_date, location, min(ts) AS opened, max(ts) AS closed
    FROM ${star/distinct_requests}
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND location IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, session_id, location, event_date
), judged AS (
    SELECT *, EXISTS (
        FROM stays AS b
        WHERE (b.user_id, b.event_date) = (a.user_id, a.event_date) AND b.location <> a.location
          AND b.opened <= a.closed AND a.opened <= b.closed
    ) AS clashes
    FROM stays AS a
)
SELECT user_id, event_date, count(*) AS spans, count(*) FILTER (clashes) AS clashing_spans,
       count(DISTINCT location) FILTER (clashes) AS clashing_locations
FROM judged
GROUP BY ALL
HAVING clashing_spans > 0
