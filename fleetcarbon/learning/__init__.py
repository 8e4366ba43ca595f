"""Models trained on trip data: CO2 prediction, imputation, forecasting, clustering and anomaly detection."""
