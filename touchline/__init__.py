"""Touchline: football match data on Spark, from downloaded CSV files to dashboards and forecasts."""

__version__ = "0.1.0"
