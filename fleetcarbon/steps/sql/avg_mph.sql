SELECT vehicle_type, pickup, dropoff, trip_distance, mph AS avg_mph FROM trips
