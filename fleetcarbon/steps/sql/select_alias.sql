SELECT vehicle_type, hour(pickup) AS period, kg AS trip_co2_kgs FROM trips
