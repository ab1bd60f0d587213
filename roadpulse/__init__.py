"""Driving-telemetry analytics on Apache Spark: from raw sensor feeds to risk scores and models."""

__version__ = "0.1.0"
