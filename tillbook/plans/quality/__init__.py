"""Read-only data quality checks on the tiers: quality gate, health, key integrity and drift."""
