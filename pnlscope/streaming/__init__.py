"""Structured Streaming ingest, deduplication and running totals."""
