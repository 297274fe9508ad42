"""Structured Streaming jobs: ingesting the topic into the stores and the live panels."""
