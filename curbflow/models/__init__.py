"""Spark ML models trained on stored reports."""
