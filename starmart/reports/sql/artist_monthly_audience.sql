WITH genders AS (
    SELECT DISTINCT ON (user_id) user_id, gender
    FROM staged_events WHERE ts IS NOT NULL AND gender IS NOT NULL ORDER BY ts DESC, gender DESC
), plays AS (
    SELECT artist_id, user_id, date_trunc('month', moment)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY artist_id, user_id) AS first_month
    FROM ${star/songplay_rows}
)
SELECT artist_id, month_start, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT user_id) FILTER (month_start = first_month) AS new_listeners,
       count(DISTINCT user_id) FILTER (gender = 'F') AS female_listeners,
       count(DISTINCT user_id) FILTER (gender = 'M') AS male_listeners
FROM plays LEFT JOIN genders USING (user_id)
GROUP BY ALL
