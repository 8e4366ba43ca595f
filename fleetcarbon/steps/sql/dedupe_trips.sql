SELECT DISTINCT * EXCLUDE (file_month) FROM raw_trips
