SELECT (cell // 24)::VARCHAR AS weekday, (cell % 24)::INTEGER AS hour, count(user_id) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners
FROM range(168) AS grid(cell) LEFT JOIN ${star/songplay_rows} ON cell = dayofweek(moment) * 24 + hour(moment)
GROUP BY cell
