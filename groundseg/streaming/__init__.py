"""Structured Streaming jobs: log ingest, live aggregates, de-duplication and replay."""
