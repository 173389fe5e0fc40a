SELECT coalesce(nullif(trim(split_part(agent, '/', 1), ' '), ''), 'unknown') AS client,
       coalesce(nullif(trim(regexp_extract(agent, '^[^(]*\(([^;)]*)', 1), ' '), ''), 'unknown') AS device,
       count(*) AS requests, count(*) FILTER (page = 'NextSong') AS plays, count(DISTINCT user_id) AS users,
       count(*) FILTER (status >= 400) AS errors
FROM (SELECT *, replace(user_agent, '"', '') AS agent FROM ${star/distinct_requests})
GROUP BY ALL
