WITH expected AS (
    SELECT vehicle_type, unnest(range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS file_month
    FROM fleets
)
SELECT e.*, count(r.file_month) = 0 AS missing, count(r.file_month) AS row_count,
       count(*) FILTER (pickup >= e.file_month AND pickup < e.file_month + INTERVAL 1 MONTH) AS in_month,
       count(*) FILTER (pickup < e.file_month) AS before_month,
       count(*) FILTER (pickup >= e.file_month + INTERVAL 1 MONTH) AS after_month,
       count(r.file_month) FILTER (pickup IS NULL) AS no_pickup
FROM expected e
LEFT JOIN raw_decade r ON r.vehicle_type = e.vehicle_type AND r.file_month = e.file_month
GROUP BY ALL
