"""Models for imputation, forecasting and anomaly detection."""
