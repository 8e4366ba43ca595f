SELECT vehicle_type, grain, period, label, n, avg_co2 FROM period_means
