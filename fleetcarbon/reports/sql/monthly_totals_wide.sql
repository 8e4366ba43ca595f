SELECT month(pickup) AS month, strftime(pickup, '%b') AS label,
       sum(kg) FILTER (vehicle_type = 'yellow_taxi') AS yellow,
       sum(kg) FILTER (vehicle_type = 'green_taxi') AS green
FROM trips
GROUP BY ALL
