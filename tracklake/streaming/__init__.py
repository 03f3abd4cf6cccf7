"""Structured Streaming jobs over topic records (windowed and hourly metrics)."""
