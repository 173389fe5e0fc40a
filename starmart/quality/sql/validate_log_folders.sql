SELECT delivery_date, count(line_no) - count(reason) AS good_lines, count(reason) AS bad_lines,
       min(ts) FILTER (reason IS NULL) AS min_ts, max(ts) FILTER (reason IS NULL) AS max_ts, bad_lines = 0 AS accepted
FROM (SELECT DISTINCT delivery_date FROM log_lines) LEFT JOIN ${sources/log_records} USING (delivery_date)
GROUP BY delivery_date
