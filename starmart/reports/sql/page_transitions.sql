WITH trails AS (
    SELECT list(page ORDER BY ts, item_in_session NULLS FIRST, page) AS pages
    FROM ${star/distinct_requests}
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
    GROUP BY user_id, session_id
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM (SELECT unnest(list_prepend(NULL, pages)) AS from_page, unnest(list_append(pages, NULL)) AS to_page FROM trails)
GROUP BY from_page, to_page
