SELECT vehicle_type, max(kg) AS trip_co2_kgs, arg_max(trip_distance, kg) AS trip_distance FROM trips GROUP BY ALL
