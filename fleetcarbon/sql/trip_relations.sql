WITH raw_trips AS (
    SELECT 'yellow_taxi' AS vehicle_type, * RENAME (tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green_taxi' AS vehicle_type, * RENAME (lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff)
    FROM green_trips
), raw_decade AS (
    SELECT * FROM raw_trips
    UNION ALL BY NAME
    SELECT 'yellow_taxi' AS vehicle_type, * RENAME (tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff)
    FROM yellow_archive
    UNION ALL BY NAME
    SELECT 'green_taxi' AS vehicle_type, * RENAME (lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff)
    FROM green_archive
), fleets AS (
    SELECT unnest(['yellow_taxi', 'green_taxi']) AS vehicle_type
), tested_trips AS (
    SELECT *,
           date_diff('second', date_trunc('second', pickup), date_trunc('second', dropoff)) AS seconds,
           coalesce(passenger_count > 0, false) AS passengers_ok,
           coalesce(trip_distance > 0, false) AS min_distance_ok,
           coalesce(trip_distance <= 100, false) AS max_distance_ok,
           coalesce(seconds <= 86400, false) AS duration_ok,
           coalesce(year(pickup) = 2024, false) AS year_ok,
           passengers_ok AND min_distance_ok AND max_distance_ok AND duration_ok AND year_ok AS all_ok
    FROM raw_trips
), trips AS (
    SELECT t.*,
           co2_grams_per_mile AS factor,
           trip_distance * co2_grams_per_mile / 1000 AS kg,
           CASE WHEN seconds > 0 THEN trip_distance / (seconds / 3600) END AS mph
    FROM (SELECT * EXCLUDE (file_month), min(file_month) AS first_file FROM tested_trips WHERE all_ok GROUP BY ALL) t
    LEFT JOIN vehicle_emissions USING (vehicle_type)
), decade_trips AS (
    SELECT t.*, trip_distance * co2_grams_per_mile / 1000 AS kg
    FROM (
        SELECT DISTINCT * EXCLUDE (file_month)
        FROM raw_decade
        WHERE passenger_count > 0 AND trip_distance > 0 AND trip_distance <= 100
          AND date_diff('second', date_trunc('second', pickup), date_trunc('second', dropoff)) <= 86400
          AND year(pickup) BETWEEN 2015 AND 2024
    ) t
    LEFT JOIN vehicle_emissions USING (vehicle_type)
), trip_periods AS (
    SELECT vehicle_type, kg,
           unnest(['hour', 'weekday', 'week', 'month']) AS grain,
           unnest([hour(pickup), dayofweek(pickup), week(pickup) - 1, month(pickup)]) AS period,
           unnest([(hour(pickup) + 1)::VARCHAR, strftime(pickup, '%a'), (week(pickup) - 1)::VARCHAR,
                   strftime(pickup, '%b')]) AS label
    FROM trips
), period_means AS (
    SELECT vehicle_type, grain, period, label, count(*) AS n, avg(kg) AS avg_co2, stddev_samp(kg) AS deviation
    FROM trip_periods
    GROUP BY ALL
), extreme_periods AS (
    SELECT 'heaviest' AS extreme, * FROM period_means
    QUALIFY row_number() OVER (PARTITION BY vehicle_type, grain ORDER BY round(avg_co2, 9) DESC, period) = 1
    UNION ALL
    SELECT 'lightest' AS extreme, * FROM period_means
    QUALIFY row_number() OVER (PARTITION BY vehicle_type, grain ORDER BY round(avg_co2, 9), period) = 1
), usable_revisions AS (
    SELECT DISTINCT * FROM emission_revisions
    WHERE vehicle_type IS NOT NULL AND effective_from IS NOT NULL AND co2_grams_per_mile >= 0
)
