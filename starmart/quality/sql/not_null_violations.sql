-- Every required column but the artist of a song is filtered on when its table is built.
SELECT table_name, column_name, row_count,
       CASE WHEN (table_name, column_name) = ('songs', 'artist_id')
            THEN (SELECT count(DISTINCT (song_id, title, year, duration)) FROM staged_songs
                  WHERE song_id IS NOT NULL AND artist_id IS NULL)
            ELSE 0 END AS null_count
FROM (VALUES ('songplays', 'start_time'), ('songplays', 'user_id'),
             ('songplays', 'song_id'), ('songplays', 'artist_id'),
             ('users', 'user_id'), ('songs', 'song_id'), ('songs', 'artist_id'), ('artists', 'artist_id'),
             ('time', 'start_time')) AS required(table_name, column_name)
JOIN ${plans/staged_sizes} USING (table_name)
WHERE version = 'after'
