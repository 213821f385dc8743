"""Structured Streaming ingestion and monitors of the order message stream."""
