"""Structured Streaming jobs: the moderation service and related streaming tables."""
