WITH survivors AS (
    SELECT vehicle_type, trip_distance, unnest(range(6)) AS step,
           unnest([true, passengers_ok, passengers_ok AND min_distance_ok,
                   passengers_ok AND min_distance_ok AND max_distance_ok,
                   passengers_ok AND min_distance_ok AND max_distance_ok AND duration_ok, all_ok]) AS is_left
    FROM tested_trips
    UNION ALL
    SELECT vehicle_type, trip_distance, 6, true FROM trips
    UNION ALL
    SELECT vehicle_type, NULL, unnest(range(7)), false FROM fleets
)
SELECT vehicle_type, step,
       ['raw', 'passengers', 'min_distance', 'max_distance', 'duration', 'year', 'duplicate'][step + 1] AS rule_name,
       count(*) FILTER (is_left) AS rows_left,
       coalesce(lag(rows_left) OVER (PARTITION BY vehicle_type ORDER BY step) - rows_left, 0) AS rows_dropped,
       coalesce(sum(trip_distance) FILTER (is_left), 0) AS miles_left
FROM survivors
GROUP BY vehicle_type, step
