SELECT vehicle_type, pulocationid, sum(trips)::BIGINT AS n,
       first(hour ORDER BY round(mean, 9) DESC, hour) AS heaviest_hour,
       first(mean ORDER BY round(mean, 9) DESC, hour) AS heaviest_avg_co2,
       first(hour ORDER BY round(mean, 9), hour) AS lightest_hour,
       first(mean ORDER BY round(mean, 9), hour) AS lightest_avg_co2
FROM (
    SELECT vehicle_type, pulocationid, hour(pickup) AS hour, count(*) AS trips, avg(kg) AS mean
    FROM trips
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
