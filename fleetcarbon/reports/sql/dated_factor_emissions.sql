WITH history AS (
    SELECT * FROM usable_revisions
    QUALIFY row_number() OVER (PARTITION BY vehicle_type, effective_from ORDER BY revision_id DESC) = 1
)
SELECT t.vehicle_type, year(pickup) AS year, count(*) AS n, count(*) FILTER (revision_id IS NULL) AS fallback_trips,
       sum(coalesce(trip_distance * co2_grams_per_mile / 1000, kg)) AS dated_kg, sum(kg) AS flat_kg
FROM decade_trips t
ASOF LEFT JOIN history h ON h.vehicle_type = t.vehicle_type AND pickup::DATE >= effective_from
GROUP BY ALL
