WITH events AS (SELECT *, delivery_date NOT BETWEEN '2024-12-09' AND '2024-12-15' AS kept FROM staged_events),
songs AS (SELECT *, delivery_date NOT BETWEEN '2024-12-09' AND '2024-12-15' AS kept FROM staged_songs),
star AS (
    SELECT 'songplays' AS table_name, user_id::VARCHAR AS key_value, bool_or(events.kept AND songs.kept) AS stays
    FROM events JOIN songs ON artist = artist_name AND song = title
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL AND song_id || artist_id IS NOT NULL
    GROUP BY ts, user_id, level, song_id, artist_id, session_id, location, user_agent
    UNION ALL
    SELECT 'users', user_id::VARCHAR, bool_or(kept) FROM events WHERE user_id IS NOT NULL
    GROUP BY user_id, first_name, last_name, gender, level
    UNION ALL
    SELECT 'songs', song_id, bool_or(kept) FROM songs WHERE song_id IS NOT NULL
    GROUP BY song_id, title, artist_id, year, duration
    UNION ALL
    SELECT 'artists', artist_id, bool_or(kept) FROM songs WHERE artist_id IS NOT NULL
    GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    UNION ALL
    SELECT 'time', (ts // 1000)::VARCHAR, bool_or(kept) FROM events WHERE ts IS NOT NULL GROUP BY ts // 1000
)
SELECT table_name, key_value, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after
FROM star GROUP BY ALL HAVING rows_after < rows_before
