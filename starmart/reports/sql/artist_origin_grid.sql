WITH homes AS (
    SELECT DISTINCT ON (artist_id) artist_id, (floor(artist_latitude / 10) * 10)::INTEGER AS cell_latitude,
           (floor(artist_longitude / 10) * 10)::INTEGER AS cell_longitude
    FROM staged_songs
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    ORDER BY delivery_date DESC, artist_latitude DESC, artist_longitude DESC
)
SELECT cell_latitude, cell_longitude, count(DISTINCT artist_id) AS artists, count(user_id) AS plays,
       count(DISTINCT user_id) AS listeners
FROM (SELECT DISTINCT artist_id FROM staged_songs WHERE artist_id IS NOT NULL)
LEFT JOIN homes USING (artist_id)
LEFT JOIN ${star/songplay_rows} USING (artist_id)
GROUP BY ALL
