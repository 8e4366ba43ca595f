SELECT vehicle_type, pickup, dropoff, passenger_count, trip_distance FROM raw_trips
