"""Queries on network monitoring data."""
