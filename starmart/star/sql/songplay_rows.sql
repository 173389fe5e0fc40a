-- The fact without its generated key, and with each row's time.
SELECT DISTINCT * EXCLUDE (delivery_date, catalog_date), make_timestamp(start_time // 1000 * 1000000) AS moment
FROM ${star/matched_plays}
