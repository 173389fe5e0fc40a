SELECT file_path, line_no, delivery_date, reason, column_name FROM ${sources/log_records} WHERE reason IS NOT NULL
