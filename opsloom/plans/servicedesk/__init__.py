"""Queries on service-desk records."""
