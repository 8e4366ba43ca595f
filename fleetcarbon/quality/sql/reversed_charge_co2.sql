WITH rides AS (
    SELECT vehicle_type, vendorid, pickup, dropoff, pulocationid, dolocationid, trip_distance, kg, total_amount
    FROM trips
), paired AS (
    SELECT * FROM rides WHERE total_amount < 0
    INTERSECT ALL
    SELECT * REPLACE (-total_amount AS total_amount) FROM rides
)
SELECT vehicle_type, month(pickup) AS month, count(*) FILTER (NOT is_pair) AS n,
       count(*) FILTER (NOT is_pair AND total_amount < 0) AS reversals, count(*) FILTER (is_pair) AS pairs,
       coalesce(sum(kg) FILTER (is_pair), 0) AS double_counted_kg
FROM (SELECT *, false AS is_pair FROM rides UNION ALL SELECT *, true FROM paired)
GROUP BY ALL
