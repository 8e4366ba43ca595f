SELECT vehicle_type, month(pickup) AS month,
       row_number() OVER (
           PARTITION BY vehicle_type, month(pickup)
           ORDER BY kg DESC, pickup, dropoff, pulocationid NULLS LAST, dolocationid NULLS LAST
       ) AS place,
       pickup, dropoff, pulocationid, dolocationid, trip_distance, kg AS trip_co2_kgs
FROM trips
QUALIFY place <= 10
