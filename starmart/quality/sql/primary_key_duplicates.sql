SELECT * FROM (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key_value,
           count(DISTINCT (first_name, last_name, gender, level)) AS row_count
    FROM staged_events GROUP BY user_id
    UNION ALL
    SELECT 'songs', song_id, count(DISTINCT (title, artist_id, year, duration)) FROM staged_songs GROUP BY song_id
    UNION ALL
    SELECT 'artists', artist_id, count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
    FROM staged_songs GROUP BY artist_id
)
WHERE key_value IS NOT NULL AND row_count > 1
