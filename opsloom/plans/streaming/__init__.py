"""Streaming queries over the landing tables."""
