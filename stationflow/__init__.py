"""Spark pipelines for weather-station and satellite irradiance data, from ingest to evaluation."""

__version__ = "0.1.0"
