"""Spark jobs for the monitoring, service-desk and finance data of an IT service provider."""

__version__ = "0.1.0"
