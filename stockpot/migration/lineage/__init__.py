"""Lineage and dependency analysis for project assets."""
