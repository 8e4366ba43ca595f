SELECT vehicle_type,
       (SELECT count(*) FROM raw_trips r WHERE r.vehicle_type = f.vehicle_type) AS rows_before,
       (SELECT count(*) FROM trips t WHERE t.vehicle_type = f.vehicle_type) AS rows_after
FROM fleets f
