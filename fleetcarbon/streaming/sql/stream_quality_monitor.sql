SELECT vehicle_type, file_month, vendorid, count(*) AS row_count,
       count(*) FILTER (NOT passengers_ok) AS bad_passengers,
       count(*) FILTER (NOT (min_distance_ok AND max_distance_ok)) AS bad_distance,
       count(*) FILTER (NOT duration_ok) AS bad_duration,
       count(*) FILTER (NOT year_ok) AS bad_year,
       count(*) FILTER (NOT all_ok) AS rejected,
       rejected / row_count AS rejected_share
FROM tested_trips
GROUP BY vehicle_type, file_month, vendorid
