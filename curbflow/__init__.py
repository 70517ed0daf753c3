"""Ride-telemetry analytics on Spark: live and historical heatmaps, dollar rates and ride sessions."""
