SELECT vehicle_type, check_name, count(*) FILTER (offends) AS violations, violations AS failing_rows,
       violations = 0 AS passed
FROM (
    SELECT vehicle_type, unnest(['zero_passengers', 'zero_distance', 'too_far', 'too_long']) AS check_name,
           unnest([passenger_count = 0, trip_distance = 0, trip_distance > 100, seconds > 86400]) AS offends
    FROM trips
)
GROUP BY vehicle_type, check_name
