WITH sides AS (
    SELECT vehicle_type, trip_distance, month(pickup) AS month, 1 AS now FROM trips
    UNION ALL
    SELECT vehicle_type, trip_distance, month(pickup) + 1, 0 FROM trips
), gaps AS (
    SELECT vehicle_type, month,
           (sum(now) OVER pair)::BIGINT AS n, (sum(1 - now) OVER pair)::BIGINT AS n_previous,
           abs(sum(now) OVER shorter / n - sum(1 - now) OVER shorter / n_previous) AS gap
    FROM sides
    WINDOW pair AS (PARTITION BY vehicle_type, month),
           shorter AS (PARTITION BY vehicle_type, month ORDER BY trip_distance)
)
SELECT vehicle_type, month, n, n_previous, max(gap) AS max_gap FROM gaps WHERE n > 0 AND n_previous > 0 GROUP BY ALL
