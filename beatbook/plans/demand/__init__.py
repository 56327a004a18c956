"""Forecasting and anomaly detection for daily incident volume per district."""
