"""Column expressions used by the parsers and cleaners (all native Spark expressions)."""
