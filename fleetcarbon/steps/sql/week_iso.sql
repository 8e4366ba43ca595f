SELECT vehicle_type, pickup, week(pickup) AS week_of_year FROM trips
