"""Modeling jobs: risk scoring, forecasting, recommendations and anomaly detection."""
