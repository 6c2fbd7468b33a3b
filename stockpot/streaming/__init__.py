"""Streaming jobs over incoming files. Each processes the available data, stops, and resumes from its checkpoint."""
