SELECT vehicle_type, hour(pickup) AS hour_of_day, count(*) AS n,
       quantile_cont(mph, 0.1) AS p10_mph, quantile_cont(mph, 0.5) AS p50_mph, quantile_cont(mph, 0.9) AS p90_mph,
       sum(trip_distance) / (sum(seconds) / 3600) AS overall_mph
FROM trips
WHERE seconds > 0
GROUP BY ALL
