WITH calendar AS (
    SELECT vehicle_type, unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT vehicle_type FROM trips)
), days AS (
    SELECT c.*, coalesce(sum(kg), 0) AS total_co2_kg
    FROM calendar c
    LEFT JOIN trips t ON t.vehicle_type = c.vehicle_type AND pickup::DATE = pickup_date
    GROUP BY ALL
)
SELECT *,
       avg(total_co2_kg) OVER alike AS weekday_mean_kg,
       (total_co2_kg - weekday_mean_kg) / stddev_samp(total_co2_kg) OVER alike AS z_score
FROM days
WINDOW alike AS (PARTITION BY vehicle_type, dayofweek(pickup_date))
QUALIFY max(total_co2_kg) OVER alike > min(total_co2_kg) OVER alike AND abs(z_score) > 3
