"""Reports built directly from the shop's source tables."""
