SELECT vehicle_type, month(pickup) AS month, count(*) AS n, sum(kg) AS total_co2_kg, max(kg) AS max_co2
FROM trips
GROUP BY ALL
