"""Structured Streaming jobs that accept arbitrarily late events and resume exactly on restart."""
