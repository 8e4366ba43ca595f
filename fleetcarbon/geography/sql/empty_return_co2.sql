WITH flows AS (
    SELECT vehicle_type, pickup::DATE AS day, a.borough AS from_borough, b.borough AS to_borough,
           count(*) AS trips, avg(kg) AS mean_kg
    FROM trips
    JOIN taxi_zones a ON a.locationid = pulocationid
    JOIN taxi_zones b ON b.locationid = dolocationid
    WHERE a.borough <> b.borough AND 'Unknown' NOT IN (a.borough, b.borough)
    GROUP BY ALL
), netted AS (
    SELECT there.*, greatest(there.trips - coalesce(back.trips, 0), 0) AS unmatched
    FROM flows there
    LEFT JOIN flows back
      ON back.vehicle_type = there.vehicle_type AND back.day = there.day
     AND back.from_borough = there.to_borough AND back.to_borough = there.from_borough
)
SELECT vehicle_type, from_borough, to_borough, sum(trips)::BIGINT AS n, sum(unmatched)::BIGINT AS unmatched_trips,
       sum(unmatched * mean_kg) AS empty_return_kg
FROM netted
GROUP BY ALL
