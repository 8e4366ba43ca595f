WITH files AS (
    SELECT vehicle_type, file_month, count(*) AS raw_rows, count(*) FILTER (NOT all_ok) AS rejected
    FROM tested_trips
    GROUP BY ALL
), arrivals AS (
    SELECT vehicle_type, first_file AS file_month, count(*) AS new_trips FROM trips GROUP BY ALL
)
SELECT files.*, coalesce(new_trips, 0) AS inserted, raw_rows - rejected - inserted AS repeats,
       (sum(inserted) OVER (PARTITION BY vehicle_type ORDER BY file_month))::BIGINT AS stored_after
FROM files
LEFT JOIN arrivals USING (vehicle_type, file_month)
