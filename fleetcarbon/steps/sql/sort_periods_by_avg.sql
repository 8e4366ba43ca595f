SELECT vehicle_type, grain, period, label, n, avg_co2
FROM period_means
ORDER BY vehicle_type, grain, round(avg_co2, 9) DESC, period
