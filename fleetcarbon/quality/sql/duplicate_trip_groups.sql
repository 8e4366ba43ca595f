SELECT vehicle_type, pickup, dropoff, pulocationid, trip_distance, total_amount,
       copies, files, first_file_month, last_file_month
FROM (
    SELECT * EXCLUDE (file_month), count(*) AS copies, count(DISTINCT file_month) AS files,
           min(file_month) AS first_file_month, max(file_month) AS last_file_month
    FROM raw_trips
    GROUP BY ALL
)
WHERE copies > 1
