"""Writers: warehouse tables, keyed loads with quarantine, JSON snapshots and SQL databases."""
