WITH kept AS (
    SELECT t.*, year(pickup) AS year, trip_distance * co2_grams_per_mile / 1000 AS kg
    FROM (
        SELECT DISTINCT * EXCLUDE (file_month)
        FROM raw_decade
        WHERE passenger_count > 0 AND trip_distance > 0 AND trip_distance <= 100
          AND date_diff('second', pickup, dropoff) <= 86400 AND year(pickup) BETWEEN 2013 AND 2024
    ) t
    LEFT JOIN vehicle_emissions USING (vehicle_type)
), means AS (
    SELECT vehicle_type, year, grain, period, round(avg(kg), 9) AS mean
    FROM (
        SELECT *, unnest(['hour', 'weekday', 'week', 'month']) AS grain,
               unnest([hour(pickup), dayofweek(pickup), week(pickup) - 1, month(pickup)]) AS period
        FROM kept
        WHERE kg IS NOT NULL
    )
    GROUP BY ALL
), answers AS (
    SELECT vehicle_type, year,
           first(period ORDER BY mean DESC, period) FILTER (grain = 'hour') AS heaviest_hour,
           first(period ORDER BY mean, period) FILTER (grain = 'hour') AS lightest_hour,
           first(period ORDER BY mean DESC, period) FILTER (grain = 'weekday') AS heaviest_weekday,
           first(period ORDER BY mean, period) FILTER (grain = 'weekday') AS lightest_weekday,
           first(period ORDER BY mean DESC, period) FILTER (grain = 'week') AS heaviest_week,
           first(period ORDER BY mean, period) FILTER (grain = 'week') AS lightest_week,
           first(period ORDER BY mean DESC, period) FILTER (grain = 'month') AS heaviest_month,
           first(period ORDER BY mean, period) FILTER (grain = 'month') AS lightest_month
    FROM means
    GROUP BY ALL
), totals AS (
    SELECT vehicle_type, year, count(*) AS n, max(kg) AS max_co2 FROM kept GROUP BY ALL
)
SELECT vehicle_type, year, CASE WHEN max_co2 IS NULL THEN 'no data' ELSE 'ok' END AS status, coalesce(n, 0) AS n,
       max_co2, answers.* EXCLUDE (vehicle_type, year)
FROM (SELECT vehicle_type, unnest(range(2013, 2025)) AS year FROM fleets)
LEFT JOIN totals USING (vehicle_type, year)
LEFT JOIN answers USING (vehicle_type, year)
