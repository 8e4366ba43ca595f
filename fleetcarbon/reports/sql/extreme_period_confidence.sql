SELECT *,
       round(high_kg, 9) >= max(round(low_kg, 9)) OVER rivals AS maybe_heaviest,
       round(low_kg, 9) <= min(round(high_kg, 9)) OVER rivals AS maybe_lightest
FROM (
    SELECT vehicle_type, grain, period, n, avg_co2,
           avg_co2 - 1.96 * deviation / sqrt(n) AS low_kg,
           avg_co2 + 1.96 * deviation / sqrt(n) AS high_kg
    FROM period_means
    WHERE n >= 2
)
WINDOW rivals AS (PARTITION BY vehicle_type, grain)
