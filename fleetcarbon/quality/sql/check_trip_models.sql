SELECT *, violations = 0 AS passed
FROM (
    SELECT vehicle_type, year(pickup) AS year, 'co2_not_null' AS check_name,
           count(*) FILTER (kg IS NULL) AS violations, count(*) FILTER (kg IS NULL) AS failing_rows
    FROM decade_trips
    GROUP BY ALL
    UNION ALL
    SELECT vehicle_type, year(pickup), check_name,
           count(DISTINCT week) FILTER (week NOT BETWEEN 0 AND 52), count(*) FILTER (week NOT BETWEEN 0 AND 52)
    FROM (
        SELECT *, unnest(['iso_week_accepted', 'zero_based_week_accepted']) AS check_name,
               unnest([week(pickup), week(pickup) - 1]) AS week
        FROM decade_trips
    )
    GROUP BY ALL
)
