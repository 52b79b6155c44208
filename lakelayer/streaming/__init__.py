"""Incremental loads and Structured Streaming jobs of the pipelines."""
