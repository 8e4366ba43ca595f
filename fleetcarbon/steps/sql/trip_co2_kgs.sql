SELECT vehicle_type, pickup, trip_distance, kg AS trip_co2_kgs FROM trips
