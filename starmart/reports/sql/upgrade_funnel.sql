WITH listened AS (
    SELECT user_id, min(ts) AS step1, min(moment) AS began
    FROM ${star/distinct_plays} WHERE level = 'free' GROUP BY user_id
), saw_offer AS (
    SELECT *, (SELECT min(ts) FROM staged_events WHERE user_id = u.user_id AND page = 'Upgrade' AND ts > step1) AS step2
    FROM listened AS u
), submitted AS (
    SELECT *, (SELECT min(ts) FROM staged_events
               WHERE user_id = u.user_id AND page = 'Submit Upgrade' AND ts > step2) AS step3
    FROM saw_offer AS u
), subscribed AS (
    SELECT *, (SELECT min(ts) FROM staged_events
               WHERE user_id = u.user_id AND page = 'NextSong' AND level = 'paid' AND ts > step3) AS step4
    FROM submitted AS u
)
SELECT date_trunc('week', began)::DATE AS week_start, count(*) AS free_listeners, count(step2) AS viewed,
       count(step3) AS upgraded, count(step4) AS paid_listeners, avg(step3 - step1) / 3600000 AS mean_hours_to_upgrade
FROM subscribed
GROUP BY week_start
