"""Readers for landing tables, paginated HTTP responses, live services and SQL warehouses."""
