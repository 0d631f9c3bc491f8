"""Readers of stored tables and landed payloads."""
