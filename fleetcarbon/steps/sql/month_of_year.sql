SELECT vehicle_type, pickup, month(pickup) AS month_of_year FROM trips
