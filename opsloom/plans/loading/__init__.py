"""Queries that load and read warehouse tables."""
