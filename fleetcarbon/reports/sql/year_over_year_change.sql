WITH months AS (
    SELECT vehicle_type, year(pickup) AS year, month(pickup) AS month, count(*) AS n, sum(kg) AS total, avg(kg) AS mean
    FROM decade_trips
    GROUP BY ALL
)
SELECT m.vehicle_type, m.year, m.month, m.total AS total_co2_kg, b.total AS base_co2_kg,
       m.total / b.total AS co2_ratio, m.n / b.n AS trips_ratio, m.mean / b.mean AS per_trip_ratio
FROM months m
LEFT JOIN months b ON b.vehicle_type = m.vehicle_type AND b.month = m.month AND b.year = m.year - 1
