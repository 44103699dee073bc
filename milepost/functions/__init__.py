"""Column expressions: per-row logic that Spark evaluates without a shuffle."""
