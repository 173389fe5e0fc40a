SELECT artist, song, count(*) AS judged_plays, count(*) FILTER (gap < 500 * length::HUGEINT) AS skipped_plays,
       skipped_plays / judged_plays AS skip_rate
FROM (
    SELECT *, min(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts
                            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - ts AS gap
    FROM ${star/distinct_plays}
    WHERE session_id IS NOT NULL
)
WHERE gap IS NOT NULL AND length > 0 AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
