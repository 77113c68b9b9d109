"""Structured Streaming jobs that monitor a directory for incoming loan deliveries."""
