WITH spans AS (
    SELECT vehicle_type, kg, seconds, date_trunc('second', pickup) AS starts, date_trunc('second', dropoff) AS ends
    FROM trips
), pieces AS (
    SELECT *, unnest(range(date_trunc('hour', starts), ends, INTERVAL 1 HOUR)) AS hour_start
    FROM spans
    WHERE seconds > 0
), shares AS (
    SELECT vehicle_type, hour_start,
           kg * date_diff('second', greatest(starts, hour_start), least(ends, hour_start + INTERVAL 1 HOUR))
               / seconds AS kg
    FROM pieces
    UNION ALL
    SELECT vehicle_type, date_trunc('hour', starts), kg FROM spans WHERE seconds <= 0
)
SELECT vehicle_type, hour_start, count(*) AS n, sum(kg) AS co2_kg FROM shares GROUP BY ALL
