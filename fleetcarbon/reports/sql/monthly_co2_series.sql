SELECT vehicle_type, month(pickup) AS month, strftime(pickup, '%b') AS label, sum(kg) AS total_co2_kg
FROM trips
GROUP BY ALL
