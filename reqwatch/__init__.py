"""Threat detection and forensics for API gateway logs, on Spark."""

__version__ = "0.2.0"
