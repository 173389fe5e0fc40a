-- Each request once, with its first delivery, its number of copies and its time.
SELECT * EXCLUDE (delivery_date), min(delivery_date) AS first_delivery, count(*) AS copies,
       make_timestamp(ts // 1000 * 1000000) AS moment
FROM staged_events
GROUP BY ALL
