SELECT vehicle_type, pickup, month(pickup) AS month_of_year, strftime(pickup, '%b') AS label FROM trips
