-- Every non-blank log line, typed, with the reason and the column if it is bad.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc,
           (SELECT list(json_path ORDER BY column_no) FROM log_paths) AS paths
    FROM log_lines
    WHERE trim(body, ' ') <> ''
), texts AS (
    SELECT *, list_transform(paths, lambda path: json_extract_string(doc, path)) AS v,
           list_transform(v, lambda x: nullif(trim(x, ' '), '')) AS n,
           list_transform(n, lambda x: CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN x END) AS whole,
           list_transform(n, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[\d.]+([eE][+-]?\d+)?') THEN x END) AS reals
    FROM documents
), typed AS (
    SELECT file_path, line_no, delivery_date, doc, n,
           v[1] AS artist, v[2] AS auth, v[3] AS first_name, v[4] AS gender,
           try_cast(whole[5] AS INTEGER) AS item_in_session, v[6] AS last_name,
           try_cast(reals[7] AS DECIMAL(18, 0)) AS length, v[8] AS level, v[9] AS location, v[10] AS method,
           v[11] AS page, try_cast(reals[12] AS DOUBLE) AS registration, try_cast(whole[13] AS BIGINT) AS session_id,
           v[14] AS song, try_cast(whole[15] AS INTEGER) AS status, try_cast(whole[16] AS BIGINT) AS ts,
           v[17] AS user_agent, try_cast(whole[18] AS BIGINT) AS user_id
    FROM texts
)
SELECT * EXCLUDE (doc, n),
       CASE WHEN strlen(artist) > 65535 THEN 'artist'
            WHEN strlen(auth) > 256 THEN 'auth'
            WHEN strlen(first_name) > 256 THEN 'first_name'
            WHEN strlen(gender) > 1 THEN 'gender'
            WHEN n[5] IS NOT NULL AND item_in_session IS NULL THEN 'item_in_session'
            WHEN strlen(last_name) > 256 THEN 'last_name'
            WHEN n[7] IS NOT NULL AND length IS NULL THEN 'length'
            WHEN strlen(level) > 4 THEN 'level'
            WHEN strlen(location) > 256 THEN 'location'
            WHEN strlen(method) > 3 THEN 'method'
            WHEN strlen(page) > 256 THEN 'page'
            WHEN n[12] IS NOT NULL AND registration IS NULL THEN 'registration'
            WHEN n[13] IS NOT NULL AND session_id IS NULL THEN 'session_id'
            WHEN strlen(song) > 256 THEN 'song'
            WHEN n[15] IS NOT NULL AND status IS NULL THEN 'status'
            WHEN n[16] IS NOT NULL AND ts IS NULL THEN 'ts'
            WHEN strlen(user_agent) > 256 THEN 'user_agent'
            WHEN n[18] IS NOT NULL AND user_id IS NULL THEN 'user_id'
       END AS column_name,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN column_name IN ('item_in_session', 'length', 'registration', 'session_id', 'status', 'ts', 'user_id')
                THEN 'bad_number'
            WHEN column_name IS NOT NULL THEN 'too_long'
       END AS reason
FROM typed
