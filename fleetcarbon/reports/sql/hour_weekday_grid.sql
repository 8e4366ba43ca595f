WITH cells AS (
    SELECT vehicle_type, cell // 24 AS day_of_week, cell % 24 AS hour_of_day
    FROM (SELECT vehicle_type, unnest(range(168)) AS cell FROM (SELECT DISTINCT vehicle_type FROM trips))
)
SELECT c.*, count(pickup) AS n, coalesce(sum(kg), 0) AS total_co2_kg, avg(kg) AS avg_co2,
       total_co2_kg / CASE WHEN day_of_week IN (1, 2) THEN 53 ELSE 52 END AS kg_per_day
FROM cells c
LEFT JOIN trips t ON t.vehicle_type = c.vehicle_type AND dayofweek(pickup) = day_of_week AND hour(pickup) = hour_of_day
GROUP BY c.vehicle_type, day_of_week, hour_of_day
