SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS requests,
       count(*) FILTER (page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0)::BIGINT AS track_seconds,
       list(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST)[1] AS entry_page,
       list(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST)[-1] AS exit_page
FROM ${star/distinct_requests}
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, session_id
