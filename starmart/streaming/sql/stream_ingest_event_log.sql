SELECT * EXCLUDE (delivery_date, column_name, reason) FROM ${sources/log_records} WHERE reason IS NULL
