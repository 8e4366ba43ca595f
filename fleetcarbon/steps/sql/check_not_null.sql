SELECT vehicle_type, 'co2_not_null' AS check_name, count(*) - count(kg) AS violations, violations AS failing_rows,
       violations = 0 AS passed
FROM trips
GROUP BY vehicle_type
