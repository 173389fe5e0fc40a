-- The log lines of the deliveries that have no bad line.
SELECT * EXCLUDE (file_path, line_no, delivery_date, column_name, reason), delivery_date
FROM ${sources/log_records}
QUALIFY count(reason) OVER (PARTITION BY delivery_date) = 0
