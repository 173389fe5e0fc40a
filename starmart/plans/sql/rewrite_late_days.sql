SELECT make_timestamp(start_time // 1000 * 1000000)::DATE AS play_date,
       count(*) FILTER (first_delivery < DATE '2025-01-01') AS rows_before, count(*) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after > rows_before THEN 'changed' ELSE 'untouched' END
           AS action
FROM (SELECT * EXCLUDE (delivery_date, catalog_date), min(delivery_date) AS first_delivery
      FROM ${star/matched_plays} GROUP BY ALL)
GROUP BY play_date
