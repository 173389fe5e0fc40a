-- Every catalogue file, with the reason and the column if it is bad. Decimals are left as checked text.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc FROM song_files
), texts AS (
    SELECT *, json_extract_string(doc, ['num_songs', 'artist_latitude', 'artist_longitude', 'duration', 'year']) AS v,
           list_transform(v, lambda x: nullif(trim(x, ' '), '')) AS n,
           list_transform(n, lambda x: CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN x END) AS whole,
           list_transform(n, lambda x: CASE WHEN try_cast(x AS DECIMAL(18, 0)) IS NOT NULL THEN x END) AS reals
    FROM documents
), typed AS (
    SELECT file_path, delivery_date, doc, n,
           try_cast(whole[1] AS INTEGER) AS num_songs, doc ->> 'artist_id' AS artist_id, reals[2] AS artist_latitude,
           reals[3] AS artist_longitude, doc ->> 'artist_location' AS artist_location,
           doc ->> 'artist_name' AS artist_name, doc ->> 'song_id' AS song_id, doc ->> 'title' AS title,
           reals[4] AS duration, try_cast(whole[5] AS INTEGER) AS year
    FROM texts
)
SELECT * EXCLUDE (doc, n),
       CASE WHEN n[1] IS NOT NULL AND num_songs IS NULL THEN 'num_songs'
            WHEN strlen(artist_id) > 256 THEN 'artist_id'
            WHEN n[2] IS NOT NULL AND artist_latitude IS NULL THEN 'artist_latitude'
            WHEN n[3] IS NOT NULL AND artist_longitude IS NULL THEN 'artist_longitude'
            WHEN strlen(artist_location) > 256 THEN 'artist_location'
            WHEN strlen(artist_name) > 65535 THEN 'artist_name'
            WHEN strlen(song_id) > 256 THEN 'song_id'
            WHEN strlen(title) > 256 THEN 'title'
            WHEN n[4] IS NOT NULL AND duration IS NULL THEN 'duration'
            WHEN n[5] IS NOT NULL AND year IS NULL THEN 'year'
       END AS column_name,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN column_name IN ('artist_id', 'artist_location', 'artist_name', 'song_id', 'title') THEN 'too_long'
            WHEN column_name IS NOT NULL THEN 'bad_number'
       END AS reason
FROM typed
