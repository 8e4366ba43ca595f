SELECT vehicle_type, pickup, dayofweek(pickup) AS day_of_week FROM trips
