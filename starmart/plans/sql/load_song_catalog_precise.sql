SELECT file_path, num_songs, artist_id, try_cast(artist_latitude AS DECIMAL(18, 5)) AS artist_latitude,
       try_cast(artist_longitude AS DECIMAL(18, 5)) AS artist_longitude, artist_location, artist_name, song_id, title,
       try_cast(duration AS DECIMAL(18, 5)) AS duration, year
FROM ${sources/catalog_records} AS record
WHERE reason IS NULL
  AND list_bool_and([x IS NULL OR try_cast(x AS DECIMAL(18, 5)) IS NOT NULL
                     FOR x IN [record.artist_latitude, record.artist_longitude, record.duration]])
