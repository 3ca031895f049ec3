"""Streaming jobs over the attendance requests as they arrive."""
