WITH members AS (
    SELECT user_id, date_trunc('week', make_timestamp(floor(min(registration))::BIGINT * 1000))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM staged_events
    WHERE user_id IS NOT NULL AND registration BETWEEN 0 AND 4e12
    GROUP BY user_id
)
SELECT cohort_week, ((date_trunc('week', moment)::DATE - cohort_week) // 7)::INTEGER AS week_no, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM members JOIN ${star/distinct_requests} USING (user_id)
WHERE moment >= cohort_week
GROUP BY 1, 2, 3
