SELECT *
FROM (SELECT * EXCLUDE (delivery_date, catalog_date), min(catalog_date) AS catalog_date
      FROM ${star/matched_plays} GROUP BY ALL)
WHERE catalog_date >= DATE '2024-12-15'
