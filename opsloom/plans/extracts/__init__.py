"""Queries on raw HTTP responses."""
