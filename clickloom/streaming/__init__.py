"""Structured Streaming jobs for live traffic, with exactly-once recovery from checkpoints."""
