SELECT vehicle_type, grain, period, label, n, avg_co2, extreme FROM extreme_periods WHERE grain = 'hour'
