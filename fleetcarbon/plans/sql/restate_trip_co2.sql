WITH winners AS (
    SELECT * FROM usable_revisions
    QUALIFY row_number() OVER (PARTITION BY vehicle_type ORDER BY effective_from DESC, revision_id DESC) = 1
)
SELECT vehicle_type, month(pickup) AS month, count(*) AS n, coalesce(co2_grams_per_mile, factor) AS new_factor,
       sum(kg) AS kg_before, sum(trip_distance * coalesce(co2_grams_per_mile, factor) / 1000) AS kg_after
FROM trips
LEFT JOIN winners USING (vehicle_type)
GROUP BY ALL
