-- All columns but the generated key.
SELECT * EXCLUDE (delivery_date, catalog_date),
       min(CASE WHEN delivery_date < DATE '2024-12-01' THEN 1 WHEN delivery_date < DATE '2025-01-01' THEN 2 ELSE 3 END)
           AS load_no
FROM ${star/matched_plays}
GROUP BY ALL
