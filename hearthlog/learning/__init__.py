"""Forecasts, segments and anomaly scores learned from the visit history."""
