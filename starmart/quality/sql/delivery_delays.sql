SELECT (first_delivery - moment::DATE)::INTEGER AS days_late, count(*) AS requests, sum(copies - 1)::BIGINT AS repeats,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
FROM ${star/distinct_requests}
WHERE ts IS NOT NULL
GROUP BY days_late
