WITH records AS (
    SELECT DISTINCT * EXCLUDE (delivery_date) FROM staged_songs WHERE artist_id IS NOT NULL
), names AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name
    FROM records WHERE artist_name <> '' GROUP BY 1, 2 ORDER BY count(*) DESC, name
), locations AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_location AS location
    FROM records WHERE artist_location <> '' GROUP BY 1, 2 ORDER BY count(*) DESC, location
), homes AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM records WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
    GROUP BY 1, 2, 3 ORDER BY count(*) DESC, latitude, longitude
)
SELECT artist_id, name, location, latitude, longitude, records
FROM (SELECT artist_id, count(*) AS records FROM records GROUP BY 1)
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN homes USING (artist_id)
