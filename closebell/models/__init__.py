"""Statistical models for co-movement, common factors, style clustering, forecasting and anomaly detection."""
