SELECT vehicle_type, pickup, dropoff, passenger_count, trip_distance, pulocationid, dolocationid, total_amount,
       vendorid, store_and_fwd_flag
FROM trips
