-- Rows and distinct keys of the seven tables for each version of staging in version_events and version_songs.
SELECT version, table_name, count(*) FILTER (present) AS row_count, count(DISTINCT key) AS key_count
FROM (
    SELECT unnest(['before', 'after']) AS version, table_name, false AS present, NULL::VARCHAR AS key
    FROM unnest(['staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists', 'time']) AS t(table_name)
    UNION ALL
    SELECT version, 'staging_events', true, user_id FROM version_events
    UNION ALL
    SELECT version, 'staging_songs', true, song_id FROM version_songs
    UNION ALL
    SELECT e.version, 'songplays', true, row_number() OVER ()
    FROM version_events AS e JOIN version_songs AS s ON e.version = s.version AND artist = artist_name AND song = title
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL AND song_id || artist_id IS NOT NULL
    GROUP BY e.version, ts, user_id, level, song_id, artist_id, session_id, location, user_agent
    UNION ALL
    SELECT version, 'users', true, user_id FROM version_events WHERE user_id IS NOT NULL
    GROUP BY version, user_id, first_name, last_name, gender, level
    UNION ALL
    SELECT version, 'songs', true, song_id FROM version_songs WHERE song_id IS NOT NULL
    GROUP BY version, song_id, title, artist_id, year, duration
    UNION ALL
    SELECT version, 'artists', true, artist_id FROM version_songs WHERE artist_id IS NOT NULL
    GROUP BY version, artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    UNION ALL
    SELECT DISTINCT version, 'time', true, ts // 1000 FROM version_events WHERE ts IS NOT NULL
)
GROUP BY ALL
