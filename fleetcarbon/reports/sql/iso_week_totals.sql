SELECT vehicle_type, isoyear(pickup) AS iso_year, week(pickup) AS iso_week,
       date_trunc('week', pickup)::DATE AS week_start,
       count(*) AS n, count(DISTINCT pickup::DATE) AS active_days, sum(kg) AS total_co2_kg, avg(kg) AS avg_co2
FROM decade_trips
GROUP BY ALL
