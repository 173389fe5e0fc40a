WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT row_no, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER in_text = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER in_text = 'public' AND lead(word, 2) OVER in_text = 'license'
                THEN 'gpl' END AS label
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_no) GROUP BY row_no, doc_id
