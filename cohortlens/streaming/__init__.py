"""Structured Streaming ingestion that keeps the published tables current."""
