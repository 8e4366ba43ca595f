SELECT vehicle_type, pickup, dropoff, seconds AS duration_seconds FROM trips
