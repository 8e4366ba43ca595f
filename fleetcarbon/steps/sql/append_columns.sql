SELECT * EXCLUDE (seconds, passengers_ok, min_distance_ok, max_distance_ok, duration_ok, year_ok, all_ok,
                  first_file, factor, kg, mph),
       kg AS trip_co2_kgs, mph AS avg_mph, hour(pickup) AS hour_of_day, dayofweek(pickup) AS day_of_week,
       week(pickup) - 1 AS week_of_year, month(pickup) AS month_of_year
FROM trips
