SELECT file_path, delivery_date, reason, column_name FROM ${sources/catalog_records} WHERE reason IS NOT NULL
