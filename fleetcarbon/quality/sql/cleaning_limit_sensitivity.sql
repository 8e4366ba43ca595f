WITH limits AS (
    SELECT *, unnest([10800, 86400, 172800])::BIGINT AS max_seconds
    FROM (SELECT vehicle_type, unnest([25, 50, 100, 200])::BIGINT AS max_miles FROM fleets)
), candidates AS (
    SELECT vehicle_type, trip_distance, seconds, trip_distance * co2_grams_per_mile / 1000 AS kg
    FROM (SELECT DISTINCT * EXCLUDE (file_month) FROM tested_trips WHERE passengers_ok AND min_distance_ok AND year_ok)
    LEFT JOIN vehicle_emissions USING (vehicle_type)
)
SELECT l.*, count(seconds) AS n, sum(kg) AS total_co2_kg, avg(kg) AS avg_co2, max(kg) AS max_co2
FROM limits l
LEFT JOIN candidates c ON c.vehicle_type = l.vehicle_type AND trip_distance <= max_miles AND seconds <= max_seconds
GROUP BY ALL
