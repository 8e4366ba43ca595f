SELECT vehicle_type, file_month, * EXCLUDE (vehicle_type, file_month) FROM raw_trips
