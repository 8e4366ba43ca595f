SELECT *,
       sum(added_kg) OVER (PARTITION BY vehicle_type, month ORDER BY file_month) AS known_kg,
       known_kg / sum(added_kg) OVER (PARTITION BY vehicle_type, month) AS known_share
FROM (
    SELECT vehicle_type, month(pickup) AS month, first_file AS file_month, count(*) AS n, sum(kg) AS added_kg
    FROM trips
    GROUP BY ALL
)
