SELECT vehicle_type, 'week_accepted' AS check_name, count(DISTINCT stray) AS violations, count(stray) AS failing_rows,
       violations = 0 AS passed
FROM (SELECT vehicle_type, CASE WHEN week(pickup) - 1 NOT BETWEEN 0 AND 52 THEN week(pickup) END AS stray FROM trips)
GROUP BY vehicle_type
