WITH rides AS (
    SELECT struct_pack(vehicle_type, vendorid, pulocationid, dolocationid, passenger_count, trip_distance,
                       duration_seconds := seconds) AS ride, pickup, kg
    FROM trips
    WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
), gaps AS (
    SELECT *, date_diff('second', lag(pickup) OVER (PARTITION BY ride ORDER BY pickup), pickup) AS gap FROM rides
), clustered AS (
    SELECT ride.*, pickup, kg, count(*) FILTER (gap > 60) OVER (PARTITION BY ride ORDER BY pickup) AS cluster_no
    FROM gaps
)
SELECT * EXCLUDE (cluster_no)
FROM (
    SELECT * EXCLUDE (pickup, kg), min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS n,
           max(kg) * (count(*) - 1) AS excess_kg
    FROM clustered
    GROUP BY ALL
)
WHERE n > 1
