SELECT *, total_co2_kg / sum(total_co2_kg) OVER (PARTITION BY vehicle_type, from_borough) AS origin_share
FROM (
    SELECT vehicle_type, coalesce(a.borough, 'Unknown') AS from_borough, coalesce(b.borough, 'Unknown') AS to_borough,
           count(*) AS n, sum(trip_distance) AS miles, sum(kg) AS total_co2_kg
    FROM trips
    LEFT JOIN taxi_zones a ON a.locationid = pulocationid
    LEFT JOIN taxi_zones b ON b.locationid = dolocationid
    GROUP BY ALL
)
