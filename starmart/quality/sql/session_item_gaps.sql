SELECT user_id, session_id, low + 1 AS first_missing, high - 1 AS last_missing, high::BIGINT - low - 1 AS missing_items
FROM (
    SELECT user_id, session_id, item_in_session AS high,
           lag(item_in_session) OVER (PARTITION BY user_id, session_id ORDER BY item_in_session) AS low
    FROM staged_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
)
WHERE high::BIGINT - low > 1
