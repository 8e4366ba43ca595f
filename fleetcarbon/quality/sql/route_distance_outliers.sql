WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips, quantile_disc(trip_distance, 0.5) AS median_miles
    FROM trips
    GROUP BY ALL
)
SELECT vehicle_type, pickup, pulocationid, dolocationid, trip_distance, route_trips, median_miles,
       (trip_distance - median_miles) * factor / 1000 AS excess_kg
FROM trips
JOIN routes USING (pulocationid, dolocationid)
WHERE route_trips >= 5 AND trip_distance > 2 * median_miles
