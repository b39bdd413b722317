"""Incremental ingest and streaming jobs on Structured Streaming."""
