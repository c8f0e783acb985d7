"""Column expressions for months, wall-clock timestamps, exact monetary aggregates, number parsing and row hashes."""
