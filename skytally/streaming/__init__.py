"""Structured Streaming jobs over the flights topic."""
