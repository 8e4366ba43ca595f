SELECT vehicle_type, year(pickup) AS year, count(DISTINCT month(pickup)) AS months, count(*) AS n,
       sum(kg) AS total_co2_kg
FROM decade_trips
GROUP BY ALL
