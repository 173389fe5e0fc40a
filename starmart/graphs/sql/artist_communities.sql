WITH RECURSIVE members AS (
    SELECT DISTINCT artist_id FROM ${star/songplay_rows} WHERE session_id IS NOT NULL
), ballots AS MATERIALIZED (
    SELECT artist_id, similar_artist_id AS voter FROM ${graphs/similar_artists}
    UNION ALL
    SELECT artist_id, artist_id FROM members
), labels(step, artist_id, label) AS (
    SELECT 0, artist_id, artist_id FROM members
    UNION ALL
    SELECT step + 1, ballots.artist_id, label
    FROM labels JOIN ballots ON labels.artist_id = voter
    WHERE step < 10
    GROUP BY step, ballots.artist_id, label
    QUALIFY row_number() OVER (PARTITION BY ballots.artist_id ORDER BY count(*) DESC, label) = 1
)
SELECT artist_id, label AS community, count(*) OVER (PARTITION BY label) AS community_size FROM labels WHERE step = 10
