"""Structured Streaming jobs: the change stream into current-state and domain tables."""
