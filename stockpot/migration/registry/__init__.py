"""Populate, persist and query the asset registry, and track its changes."""
