SELECT vehicle_type, pickup, week(pickup) - 1 AS week_of_year FROM trips
