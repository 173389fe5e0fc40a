WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, artist_id FROM ${star/songplay_rows} WHERE session_id IS NOT NULL)
), pairs AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
    FROM heard AS a JOIN heard AS b USING (user_id, session_id)
    WHERE a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY jaccard DESC, similar_artist_id))::INTEGER AS place,
       similar_artist_id, shared_sessions, jaccard
FROM pairs
QUALIFY place <= 10
