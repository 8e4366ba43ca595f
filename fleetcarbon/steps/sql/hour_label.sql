SELECT vehicle_type, pickup, hour(pickup) AS hour_of_day, (hour(pickup) + 1)::VARCHAR AS label FROM trips
