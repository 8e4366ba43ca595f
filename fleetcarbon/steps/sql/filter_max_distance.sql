SELECT vehicle_type, pickup, dropoff, passenger_count, trip_distance, pulocationid, dolocationid, total_amount
FROM tested_trips
WHERE max_distance_ok
