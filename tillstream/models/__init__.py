"""Models trained on the purchase archive: forecasts, segments, recommendations and anomalies."""
