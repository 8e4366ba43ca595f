WITH means AS (
    SELECT vehicle_type, grain, period, label, avg(kg) AS co2_kg, count(*) AS n
    FROM (
        SELECT vehicle_type, kg,
               unnest(['hour', 'weekday', 'week', 'month']) AS grain,
               unnest([hour(pickup), dayofweek(pickup), week(pickup) - 1, month(pickup)]) AS period,
               unnest([(hour(pickup) + 1)::VARCHAR, strftime(pickup, '%a'), (week(pickup) - 1)::VARCHAR,
                       strftime(pickup, '%b')]) AS label
        FROM decade_trips
    )
    GROUP BY ALL
)
SELECT vehicle_type, grain, 'heaviest' AS extreme, period, label, co2_kg, n, NULL AS trip_distance FROM means
QUALIFY row_number() OVER (PARTITION BY vehicle_type, grain ORDER BY round(co2_kg, 9) DESC, period) = 1
UNION ALL
SELECT vehicle_type, grain, 'lightest', period, label, co2_kg, n, NULL FROM means
QUALIFY row_number() OVER (PARTITION BY vehicle_type, grain ORDER BY round(co2_kg, 9), period) = 1
UNION ALL
SELECT vehicle_type, 'trip', 'heaviest', NULL, NULL, max(kg), NULL, arg_max(trip_distance, kg)
FROM decade_trips
GROUP BY vehicle_type
