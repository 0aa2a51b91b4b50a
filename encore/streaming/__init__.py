"""Structured Streaming loaders built on the batch plans."""
