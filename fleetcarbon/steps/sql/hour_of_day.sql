SELECT vehicle_type, pickup, hour(pickup) AS hour_of_day FROM trips
