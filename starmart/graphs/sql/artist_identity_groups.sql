WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS name FROM staged_songs WHERE artist_id IS NOT NULL
), reached(artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT reached.artist_id, b.artist_id
    FROM reached JOIN names AS a ON a.artist_id = other JOIN names AS b USING (name)
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY artist_id
