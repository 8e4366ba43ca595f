SELECT * FROM (SELECT vehicle_type, pickup, trip_distance FROM trips) JOIN vehicle_emissions USING (vehicle_type)
