"""Queries on ledger accounts and job cards."""
