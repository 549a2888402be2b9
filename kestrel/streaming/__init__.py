"""Structured Streaming pipelines over the message feed."""
