WITH latest AS (
    SELECT DISTINCT ON (user_id, early) user_id, first_name, last_name, gender, level, ts AS last_ts, early
    FROM (SELECT *, unnest([false, delivery_date < DATE '2025-01-01']) AS early FROM staged_events)
    WHERE user_id IS NOT NULL
    ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST,
             gender DESC NULLS LAST
)
SELECT merged.* EXCLUDE (early),
       CASE WHEN stored.user_id IS NULL THEN 'inserted'
            WHEN (merged.first_name, merged.last_name, merged.gender, merged.level, merged.last_ts) IS DISTINCT FROM
                 (stored.first_name, stored.last_name, stored.gender, stored.level, stored.last_ts) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM latest AS merged LEFT JOIN latest AS stored ON merged.user_id = stored.user_id AND stored.early
WHERE NOT merged.early
