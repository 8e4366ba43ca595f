SELECT vehicle_type, grain, extreme, period, avg_co2, n FROM extreme_periods
