"""Structured Streaming versions of the ingestion and decoding jobs."""
