SELECT DISTINCT * EXCLUDE (delivery_date, catalog_date)
FROM ${star/matched_plays}
WHERE catalog_date <= delivery_date + 7
