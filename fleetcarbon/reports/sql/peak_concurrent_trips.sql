WITH spans AS (
    SELECT vehicle_type, date_trunc('second', pickup) AS starts, date_trunc('second', dropoff) AS ends
    FROM trips
    WHERE seconds > 0
), events AS (
    SELECT vehicle_type, unnest([starts, ends, starts::DATE::TIMESTAMP]) AS moment, unnest([1, -1, 0]) AS step
    FROM spans
), levels AS (
    SELECT vehicle_type, moment::DATE AS pickup_date,
           (sum(step) OVER (PARTITION BY vehicle_type ORDER BY moment))::BIGINT AS peak_trips, moment AS peak_at
    FROM events
    QUALIFY step >= 0
)
SELECT * FROM levels
QUALIFY row_number() OVER (PARTITION BY vehicle_type, pickup_date ORDER BY peak_trips DESC, peak_at) = 1
