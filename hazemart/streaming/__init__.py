"""Structured Streaming jobs over the change feed of inserted, updated and deleted observations."""
