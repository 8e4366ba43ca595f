SELECT vehicle_type,
       row_number() OVER (
           PARTITION BY vehicle_type ORDER BY round(sum(kg), 6) DESC, pulocationid, dolocationid
       ) AS place,
       pulocationid, dolocationid, a.zone_name AS from_zone, b.zone_name AS to_zone, count(*) AS n,
       sum(kg) AS total_co2_kg
FROM trips
LEFT JOIN taxi_zones a ON a.locationid = pulocationid
LEFT JOIN taxi_zones b ON b.locationid = dolocationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY vehicle_type, pulocationid, dolocationid, from_zone, to_zone
QUALIFY place <= 20
