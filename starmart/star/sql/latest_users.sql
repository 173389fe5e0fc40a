SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender, level
FROM staged_events
WHERE user_id IS NOT NULL
ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST,
         gender DESC NULLS LAST
