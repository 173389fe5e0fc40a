WITH heard AS (
    SELECT *, moment::DATE AS day, day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS streak
    FROM ${star/distinct_plays}
), streaks AS (
    SELECT user_id, max(days) AS days
    FROM (SELECT user_id, count(DISTINCT day) AS days FROM heard GROUP BY user_id, streak)
    GROUP BY user_id
), favourites AS (
    SELECT DISTINCT ON (user_id) user_id, artist AS top_artist
    FROM heard WHERE artist IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, artist
)
SELECT user_id, count(*) AS plays, coalesce(sum(length), 0)::BIGINT AS track_seconds,
       count(DISTINCT day)::INTEGER AS active_days, days::INTEGER AS longest_streak, count(DISTINCT artist) AS artists,
       top_artist, count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM heard JOIN streaks USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY ALL
