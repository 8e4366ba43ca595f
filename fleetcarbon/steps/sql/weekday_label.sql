SELECT vehicle_type, pickup, dayofweek(pickup) AS day_of_week, strftime(pickup, '%a') AS label FROM trips
