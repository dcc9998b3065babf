"""Full extracts from web services: nightly snapshots of any entity and field-mapped loads."""
