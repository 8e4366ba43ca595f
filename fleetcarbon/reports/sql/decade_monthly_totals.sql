SELECT vehicle_type, year(pickup) AS year, month(pickup) AS month, strftime(pickup, '%b') AS label,
       count(*) AS n, sum(kg) AS total_co2_kg
FROM decade_trips
GROUP BY ALL
