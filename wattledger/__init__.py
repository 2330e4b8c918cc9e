"""Electricity-meter readings on Spark: ingestion, daily summaries, tariffs and analytics."""

__version__ = "0.2.0"
