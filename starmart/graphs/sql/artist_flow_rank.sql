WITH RECURSIVE entries AS MATERIALIZED (
    SELECT artist, lead(artist) OVER (PARTITION BY user_id, session_id ORDER BY ts, artist) AS target
    FROM (SELECT DISTINCT user_id, session_id, ts, artist FROM ${star/distinct_plays})
    WHERE session_id IS NOT NULL AND artist IS NOT NULL
), edges AS MATERIALIZED (
    SELECT artist, target, count(*) / sum(count(*)) OVER (PARTITION BY artist) AS share
    FROM entries WHERE artist <> target GROUP BY artist, target
), scores(step, n, artist, score) AS (
    SELECT 0, count(*) OVER (), artist, 1 / count(*) OVER () FROM entries GROUP BY artist
    UNION ALL
    SELECT step + 1, n, artist,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + (SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges USING (artist)) / n)
    FROM scores
    LEFT JOIN (SELECT target, sum(score * share) AS received FROM scores JOIN edges USING (artist) GROUP BY target)
      ON target = artist
    WHERE step < 20
)
SELECT artist, score FROM scores WHERE step = 20
