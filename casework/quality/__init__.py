"""Read-only data quality checks of stored and incoming rows against the declared constraints."""
