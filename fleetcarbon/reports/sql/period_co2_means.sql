SELECT vehicle_type, grain, period, label, n, avg_co2,
       row_number() OVER (PARTITION BY vehicle_type, grain ORDER BY round(avg_co2, 9) DESC, period) AS place
FROM period_means
