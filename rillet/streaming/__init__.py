"""Structured Streaming pipelines and the stateful rise-alert processor."""
