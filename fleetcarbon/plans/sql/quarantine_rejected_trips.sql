WITH numbered AS (
    SELECT record.*, file_month, row_number() OVER (PARTITION BY record ORDER BY file_month) AS copy_no
    FROM (SELECT struct_pack(*COLUMNS(* EXCLUDE (file_month))) AS record, file_month FROM tested_trips)
)
SELECT vehicle_type, file_month, pickup, dropoff, passenger_count, trip_distance, total_amount,
       concat_ws(',',
           CASE WHEN NOT passengers_ok THEN 'passengers' END,
           CASE WHEN NOT min_distance_ok THEN 'min_distance' END,
           CASE WHEN NOT max_distance_ok THEN 'max_distance' END,
           CASE WHEN NOT duration_ok THEN 'duration' END,
           CASE WHEN NOT year_ok THEN 'year' END,
           CASE WHEN all_ok THEN 'duplicate' END
       ) AS reasons
FROM numbered
WHERE NOT all_ok OR copy_no > 1
