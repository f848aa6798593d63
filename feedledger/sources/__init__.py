"""Reading and writing feeds, settings and kept tables."""
