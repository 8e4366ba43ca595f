WITH ranked AS (
    SELECT vehicle_type, kg, row_number() OVER (PARTITION BY vehicle_type ORDER BY kg DESC) AS n FROM trips
), summed AS (
    SELECT *, sum(kg) OVER (PARTITION BY vehicle_type ORDER BY n) AS total_co2_kg FROM ranked
), cuts AS (
    SELECT *, unnest(range(1, 101)) AS top_percent
    FROM (SELECT vehicle_type, count(*) AS fleet_trips, sum(kg) AS fleet_kg FROM trips GROUP BY ALL)
)
SELECT c.vehicle_type, top_percent, n, kg AS min_co2, total_co2_kg, total_co2_kg / fleet_kg AS co2_share
FROM cuts c
JOIN summed s ON s.vehicle_type = c.vehicle_type AND n = ceil(top_percent * fleet_trips / 100)
