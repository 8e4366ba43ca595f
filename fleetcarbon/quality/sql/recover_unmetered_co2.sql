WITH unmetered AS (
    SELECT DISTINCT * EXCLUDE (file_month)
    FROM tested_trips
    WHERE passengers_ok AND duration_ok AND year_ok AND NOT all_ok
), of_route AS (
    SELECT vehicle_type, pulocationid, dolocationid, quantile_disc(trip_distance, 0.5) AS route_miles
    FROM trips
    GROUP BY ALL
), of_fleet AS (
    SELECT vehicle_type, factor, quantile_disc(trip_distance, 0.5) AS fleet_miles FROM trips GROUP BY ALL
)
SELECT vehicle_type, month(pickup) AS month, count(*) AS rides, count(route_miles) AS from_route,
       sum(coalesce(route_miles, fleet_miles) * factor / 1000) AS recovered_kg
FROM unmetered
LEFT JOIN of_route USING (vehicle_type, pulocationid, dolocationid)
LEFT JOIN of_fleet USING (vehicle_type)
GROUP BY ALL
