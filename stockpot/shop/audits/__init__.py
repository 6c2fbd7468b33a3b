"""Data quality audits for the shop's tables."""
