WITH activity AS (
    SELECT DISTINCT user_id, moment::DATE AS day
    FROM ${star/distinct_requests}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day >= event_date - 6) AS weekly_users, count(DISTINCT user_id) AS monthly_users
FROM (SELECT DISTINCT day AS event_date FROM activity) JOIN activity ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
