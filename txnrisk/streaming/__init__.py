"""Structured Streaming jobs: real-time features, scoring and monitoring."""
