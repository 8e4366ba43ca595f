SELECT vehicle_type, pickup, dropoff, passenger_count, trip_distance, pulocationid, dolocationid, total_amount,
       kg AS trip_co2_kgs, mph AS avg_mph, hour(pickup) AS hour_of_day, dayofweek(pickup) AS day_of_week,
       week(pickup) AS week_of_year, month(pickup) AS month_of_year
FROM trips
SEMI JOIN vehicle_emissions USING (vehicle_type)
