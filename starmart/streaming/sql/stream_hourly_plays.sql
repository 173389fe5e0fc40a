SELECT date_trunc('hour', moment) AS hour_start, level, count(*) FILTER (NOT late) AS plays,
       coalesce(sum(length) FILTER (NOT late), 0)::BIGINT AS track_seconds, count(*) FILTER (late) AS late_plays
FROM (SELECT *, first_delivery - moment::DATE > 2 AS late FROM ${star/distinct_plays})
GROUP BY ALL
