"""Structured Streaming ingestion of landed responses."""
