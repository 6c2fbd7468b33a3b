"""Detect overlaps between projects and merge the projects into one workspace."""
