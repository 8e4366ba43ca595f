WITH staged AS (
    SELECT 'raw' AS stage, * EXCLUDE (file_month), count(*) AS copies FROM tested_trips GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'clean' AS stage, *, count(*) AS copies FROM trips GROUP BY ALL
    UNION ALL BY NAME
    SELECT unnest(['raw', 'clean']) AS stage, vehicle_type, 0 AS copies FROM fleets
)
SELECT vehicle_type, stage, sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (passenger_count = 0), 0)::BIGINT AS zero_passengers,
       coalesce(sum(copies) FILTER (trip_distance = 0), 0)::BIGINT AS zero_distance,
       coalesce(sum(copies) FILTER (trip_distance > 100), 0)::BIGINT AS too_far,
       coalesce(sum(copies) FILTER (seconds > 86400), 0)::BIGINT AS too_long,
       (sum(copies) - count(*) FILTER (copies > 0))::BIGINT AS duplicates
FROM staged
GROUP BY ALL
