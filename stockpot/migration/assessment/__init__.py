"""Migration readiness assessment for projects."""
