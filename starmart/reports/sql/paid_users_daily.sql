WITH sightings AS (
    SELECT DISTINCT ON (user_id, day) user_id, moment::DATE AS day, level
    FROM ${star/distinct_requests}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid')
    ORDER BY ts DESC, level DESC
), states AS (
    SELECT event_date, arg_max(level, day) AS today, arg_max(level, day) FILTER (day < event_date) AS yesterday
    FROM (SELECT DISTINCT day AS event_date FROM sightings) JOIN sightings ON day <= event_date
    GROUP BY event_date, user_id
)
SELECT event_date, count(*) FILTER (today = 'paid') AS paid_users, count(*) FILTER (today = 'free') AS free_users,
       count(*) FILTER (yesterday = 'free' AND today = 'paid') AS upgrades,
       count(*) FILTER (yesterday = 'paid' AND today = 'free') AS downgrades
FROM states
GROUP BY event_date
