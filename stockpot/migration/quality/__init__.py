"""Validate migrated assets against their sources and governance rules."""
