SELECT *, total_co2_kg / sum(total_co2_kg) OVER (PARTITION BY vehicle_type, vendorid) AS co2_share
FROM (
    SELECT vehicle_type, vendorid,
           CASE WHEN seconds < 0 THEN 'negative_duration' WHEN seconds = 0 THEN 'zero_duration'
                WHEN round(mph, 9) > 80 THEN 'too_fast' WHEN round(mph, 9) < 1 THEN 'too_slow' ELSE 'plausible'
           END AS speed_class,
           count(*) AS n, sum(kg) AS total_co2_kg
    FROM trips
    GROUP BY ALL
)
