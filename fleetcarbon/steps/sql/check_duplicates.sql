SELECT vehicle_type, coalesce(sum(copies), 0)::BIGINT AS row_count, coalesce(sum(copies - 1), 0)::BIGINT AS duplicates
FROM fleets
LEFT JOIN (SELECT *, count(*) AS copies FROM trips GROUP BY ALL) USING (vehicle_type)
GROUP BY vehicle_type
