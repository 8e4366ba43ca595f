SELECT *,
       sum(n) OVER shorter / sum(n) OVER fleet AS cumulative_trip_share,
       sum(total_co2_kg) OVER shorter / sum(total_co2_kg) OVER fleet AS cumulative_co2_share
FROM (
    SELECT vehicle_type, ceil(trip_distance)::BIGINT AS up_to_miles, count(*) AS n, sum(kg) AS total_co2_kg
    FROM trips
    GROUP BY ALL
)
WINDOW fleet AS (PARTITION BY vehicle_type), shorter AS (PARTITION BY vehicle_type ORDER BY up_to_miles)
