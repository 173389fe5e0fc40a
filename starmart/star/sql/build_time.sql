SELECT moment AS start_time, hour(moment)::INTEGER AS hour, day(moment)::INTEGER AS day, week(moment)::INTEGER AS week,
       month(moment)::VARCHAR AS month, year(moment)::INTEGER AS year, dayofweek(moment)::VARCHAR AS weekday
FROM ${star/distinct_requests}
WHERE ts IS NOT NULL
GROUP BY moment
