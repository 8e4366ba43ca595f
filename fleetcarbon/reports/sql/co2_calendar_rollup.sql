SELECT CASE grouping(vehicle_type, quarter, month, pickup_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'fleet' ELSE 'all'
       END AS level,
       vehicle_type, quarter, month, pickup_date,
       count(*) AS n, sum(trip_distance) AS miles, sum(kg) AS total_co2_kg, avg(kg) AS avg_co2
FROM (SELECT *, quarter(pickup) AS quarter, month(pickup) AS month, pickup::DATE AS pickup_date FROM trips)
GROUP BY ROLLUP (vehicle_type, quarter, month, pickup_date)
HAVING count(*) > 0
