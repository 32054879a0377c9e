"""Column expressions (native Spark expressions unless stated)."""
