SELECT DISTINCT * EXCLUDE (file_month), 'yellow_taxi' AS vehicle_type
FROM yellow_trips
WHERE passenger_count > 0 AND trip_distance > 0 AND trip_distance <= 100 AND year(tpep_pickup_datetime) = 2024
  AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) <= 86400
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (file_month), 'green_taxi' AS vehicle_type
FROM green_trips
WHERE passenger_count > 0 AND trip_distance > 0 AND trip_distance <= 100 AND year(lpep_pickup_datetime) = 2024
  AND date_diff('second', lpep_pickup_datetime, lpep_dropoff_datetime) <= 86400
