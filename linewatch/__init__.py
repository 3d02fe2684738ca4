"""Spark jobs over broadband network telemetry: captured router output and metric history."""

__version__ = "0.1.0"
