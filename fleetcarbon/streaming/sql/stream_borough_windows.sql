SELECT coalesce(borough, 'Unknown') AS borough,
       time_bucket(INTERVAL 15 MINUTE, pickup) - to_minutes(back) AS window_start, count(*) AS n,
       sum(kg) AS total_co2_kg
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM trips)
LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY ALL
