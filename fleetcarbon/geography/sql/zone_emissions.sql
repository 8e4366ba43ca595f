SELECT vehicle_type, pulocationid, borough, zone_name, count(*) AS n, sum(kg) AS total_co2_kg, avg(kg) AS avg_co2,
       sum(kg) / sum(sum(kg)) OVER (PARTITION BY vehicle_type) AS co2_share
FROM trips
LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY vehicle_type, pulocationid, borough, zone_name
