SELECT vehicle_type, month(pickup) AS month, sum(kg) AS total_co2_kg FROM trips GROUP BY ALL
