WITH totals AS (
    SELECT vehicle_type, factor, sum(trip_distance) AS miles, sum(kg) AS current_kg FROM trips GROUP BY ALL
), scenarios AS (
    SELECT * RENAME (vehicle_type AS scenario_type), unnest(['yellow_taxi', 'green_taxi']) AS fleet
    FROM vehicle_emissions
)
SELECT vehicle_type, scenario_type, miles, current_kg,
       miles * co2_grams_per_mile / 1000 AS scenario_kg,
       miles * (factor - co2_grams_per_mile) / 1000 AS saved_kg,
       CASE WHEN mpg_city > 0 THEN miles / mpg_city END AS city_gallons
FROM totals
JOIN scenarios ON fleet = vehicle_type
