SELECT 'yellow_staging' AS model, 'view' AS kind, count(*) AS row_count FROM trips WHERE vehicle_type = 'yellow_taxi'
UNION ALL
SELECT 'green_staging', 'view', count(*) FROM trips WHERE vehicle_type = 'green_taxi'
UNION ALL
SELECT 'yellow_transformed', 'table', count(*) FROM trips WHERE vehicle_type = 'yellow_taxi'
UNION ALL
SELECT 'green_transformed', 'table', count(*) FROM trips WHERE vehicle_type = 'green_taxi'
