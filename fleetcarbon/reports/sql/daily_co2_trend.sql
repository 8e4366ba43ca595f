WITH calendar AS (
    SELECT vehicle_type, unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT vehicle_type FROM trips)
), days AS (
    SELECT c.*, count(pickup) AS n, coalesce(sum(kg), 0) AS total_co2_kg
    FROM calendar c
    LEFT JOIN trips t ON t.vehicle_type = c.vehicle_type AND pickup::DATE = pickup_date
    GROUP BY ALL
)
SELECT *,
       avg(total_co2_kg) OVER (PARTITION BY vehicle_type ORDER BY pickup_date ROWS 6 PRECEDING) AS mean_7d_kg,
       sum(total_co2_kg) OVER (PARTITION BY vehicle_type ORDER BY pickup_date) AS year_to_date_kg
FROM days
