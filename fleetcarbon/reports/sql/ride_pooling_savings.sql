WITH pooled AS (
    SELECT vehicle_type, pickup, kg,
           pulocationid IS NOT NULL AND dolocationid IS NOT NULL
               AND row_number() OVER (pool ORDER BY kg DESC) > ceil(sum(passenger_count) OVER pool / 4) AS saved
    FROM trips
    WINDOW pool AS (
        PARTITION BY vehicle_type, pulocationid, dolocationid, date_trunc('hour', pickup), minute(pickup) // 10
    )
)
SELECT vehicle_type, month(pickup) AS month, count(*) AS n, sum(kg) AS total_co2_kg,
       count(*) FILTER (saved) AS saved_trips, coalesce(sum(kg) FILTER (saved), 0) AS saved_kg
FROM pooled
GROUP BY ALL
