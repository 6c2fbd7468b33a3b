"""Column functions. All build native Spark expressions, so no rows are serialized to Python."""
