SELECT vehicle_type, pickup, year(pickup) AS year FROM trips
