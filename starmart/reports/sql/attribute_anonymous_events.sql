WITH anonymous AS MATERIALIZED (
    SELECT row_number() OVER () AS request_no, ts, session_id, item_in_session, page
    FROM ${star/distinct_requests} WHERE user_id IS NULL
)
SELECT a.ts, a.session_id, a.item_in_session, a.page, s.user_id, s.ts - a.ts AS gap_ms
FROM anonymous AS a
LEFT JOIN (FROM staged_events WHERE user_id IS NOT NULL) AS s
  ON a.session_id = s.session_id AND s.ts BETWEEN a.ts - 1800000 AND a.ts + 1800000
QUALIFY row_number() OVER (PARTITION BY request_no ORDER BY abs(s.ts - a.ts), s.ts DESC, s.user_id) = 1
