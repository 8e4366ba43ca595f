SELECT vehicle_type, fuel_type, mpg_city, mpg_highway, co2_grams_per_mile, vehicle_year_avg, revision_id,
       CASE WHEN vehicle_type IN (SELECT vehicle_type FROM vehicle_emissions) THEN 'updated' ELSE 'inserted'
       END AS outcome
FROM usable_revisions
QUALIFY row_number() OVER (PARTITION BY vehicle_type ORDER BY effective_from DESC, revision_id DESC) = 1
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM vehicle_emissions ANTI JOIN usable_revisions USING (vehicle_type)
