"""Data audits: table diffs, reconciliation, drift between versions and PII detection."""
