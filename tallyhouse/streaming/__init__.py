"""Structured Streaming jobs that run procedures and update logs and replicas incrementally from feeds."""
