"""Structured Streaming jobs. Each `start_*` function returns running queries that resume from their checkpoint."""
