WITH history AS (
    SELECT * FROM usable_revisions
    QUALIFY row_number() OVER (PARTITION BY vehicle_type, effective_from ORDER BY revision_id DESC) = 1
), years AS (
    SELECT t.vehicle_type, year(pickup) AS year, count(*) AS n, sum(trip_distance) AS miles,
           sum(coalesce(trip_distance * co2_grams_per_mile / 1000, kg)) AS total
    FROM decade_trips t
    ASOF LEFT JOIN history h ON h.vehicle_type = t.vehicle_type AND pickup::DATE >= effective_from
    GROUP BY ALL
), ratios AS (
    SELECT y.vehicle_type, y.year, y.total, y.total - b.total AS change_kg, y.n / b.n AS trips_ratio,
           y.miles / b.miles AS miles_ratio, y.total / b.total AS co2_ratio,
           CASE WHEN abs(co2_ratio - 1) < 1e-12 THEN y.total ELSE change_kg / ln(co2_ratio) END AS log_mean
    FROM years y
    JOIN years b ON b.vehicle_type = y.vehicle_type AND b.year = y.year - 1
    WHERE y.total > 0 AND b.total > 0
)
SELECT vehicle_type, year, total AS total_co2_kg, change_kg,
       log_mean * ln(trips_ratio) AS from_trips_kg,
       log_mean * ln(miles_ratio / trips_ratio) AS from_distance_kg,
       log_mean * ln(co2_ratio / miles_ratio) AS from_factor_kg
FROM ratios
