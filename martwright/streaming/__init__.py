"""Structured Streaming jobs: running totals, fact load and landed-file ingest."""
