-- The catalogue files of the deliveries that have no bad file.
SELECT num_songs, artist_id, artist_latitude::DECIMAL(18, 0) AS artist_latitude,
       artist_longitude::DECIMAL(18, 0) AS artist_longitude, artist_location, artist_name, song_id, title,
       duration::DECIMAL(18, 0) AS duration, year, delivery_date
FROM ${sources/catalog_records}
QUALIFY count(reason) OVER (PARTITION BY delivery_date) = 0
