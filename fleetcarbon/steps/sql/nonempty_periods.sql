SELECT vehicle_type, grain, period, n FROM period_means WHERE n > 0
