"""SQL dialect translation."""
