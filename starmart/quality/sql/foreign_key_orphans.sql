WITH fact AS (SELECT * FROM ${star/songplay_rows}),
     early_events AS (FROM staged_events WHERE delivery_date < DATE '2025-01-01'),
     early_songs AS (FROM staged_songs WHERE delivery_date < DATE '2025-01-01')
SELECT child_column, key_value, count(*) AS child_rows
FROM (
    SELECT 'songplays.user_id' AS child_column, user_id::VARCHAR AS key_value
    FROM fact ANTI JOIN early_events USING (user_id)
    UNION ALL
    SELECT 'songplays.song_id', song_id FROM fact ANTI JOIN early_songs USING (song_id)
    UNION ALL
    SELECT 'songplays.artist_id', artist_id FROM fact ANTI JOIN early_songs USING (artist_id)
    UNION ALL
    SELECT 'songplays.start_time', start_time // 1000
    FROM fact ANTI JOIN early_events ON start_time // 1000 = ts // 1000
    UNION ALL
    SELECT 'songs.artist_id', artist_id
    FROM (SELECT song_id, title, artist_id, year, duration FROM staged_songs WHERE song_id IS NOT NULL GROUP BY ALL)
    ANTI JOIN early_songs USING (artist_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
