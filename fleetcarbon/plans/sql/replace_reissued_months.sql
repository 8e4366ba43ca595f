WITH states AS (
    SELECT 'before' AS state, * FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'after' AS state, * FROM yellow_trips ANTI JOIN yellow_reissues USING (file_month)
    UNION ALL BY NAME
    SELECT 'after' AS state, * FROM yellow_reissues QUALIFY issued_at = max(issued_at) OVER (PARTITION BY file_month)
), kept AS (
    SELECT DISTINCT * EXCLUDE (file_month, issued_at),
           trip_distance * (SELECT co2_grams_per_mile FROM vehicle_emissions WHERE vehicle_type = 'yellow_taxi')
               / 1000 AS kg
    FROM states
    WHERE passenger_count > 0 AND trip_distance > 0 AND trip_distance <= 100 AND year(tpep_pickup_datetime) = 2024
      AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) <= 86400
)
SELECT month(tpep_pickup_datetime) AS month,
       count(*) FILTER (state = 'before') AS n_before, count(*) FILTER (state = 'after') AS n_after,
       coalesce(sum(kg) FILTER (state = 'before'), 0) AS kg_before,
       coalesce(sum(kg) FILTER (state = 'after'), 0) AS kg_after
FROM kept
GROUP BY ALL
