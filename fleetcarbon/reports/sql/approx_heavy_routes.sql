SELECT vehicle_type, pulocationid, dolocationid, sum(kg) AS estimated_kg,
       sum(sum(kg)) OVER (PARTITION BY vehicle_type) AS fleet_kg
FROM decade_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY vehicle_type, pulocationid, dolocationid
QUALIFY estimated_kg >= 0.0015 * fleet_kg
