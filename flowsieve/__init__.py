"""Threat analytics for network flows on Apache Spark."""

__version__ = "0.2.0"
