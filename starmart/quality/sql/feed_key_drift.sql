WITH documents AS (
    SELECT feed, delivery_date, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM (SELECT 'log' AS feed, delivery_date, body FROM log_lines
          UNION ALL SELECT 'song', delivery_date, body FROM song_files)
), entries AS (
    SELECT *, json_type(doc, '/' || json_key) AS found
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS json_key FROM documents)
)
SELECT feed, json_key,
       CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS json_type,
       count(*) AS records, min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery,
       CASE feed WHEN 'log' THEN '$.' || json_key IN (SELECT json_path FROM log_paths)
            ELSE json_key IN (SELECT column_name FROM (DESCRIBE staged_songs) WHERE column_name <> 'delivery_date')
       END AS declared
FROM entries
GROUP BY 1, 2, 3
