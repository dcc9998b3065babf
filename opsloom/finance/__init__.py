"""Finance dimensions built from the ledger accounts and job cards of multiple companies."""
