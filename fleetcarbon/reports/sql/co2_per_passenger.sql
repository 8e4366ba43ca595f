SELECT vehicle_type, month(pickup) AS month, try_cast(sum(passenger_count) AS BIGINT) AS passengers,
       sum(passenger_count * trip_distance) AS passenger_miles, sum(kg) / sum(passenger_count) AS kg_per_passenger,
       1000 * sum(kg) / passenger_miles AS grams_per_passenger_mile,
       coalesce(sum(kg) FILTER (passenger_count = 1), 0) / sum(kg) AS solo_co2_share
FROM trips
GROUP BY vehicle_type, month
