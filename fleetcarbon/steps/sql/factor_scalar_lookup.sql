SELECT vehicle_type, pickup, trip_distance, factor AS co2_grams_per_mile FROM trips
