"""Hourly weather data for many locations on Spark: ingestion, data quality checks, labels and forecasts."""

__version__ = "0.2.0"
