"""Structured Streaming jobs: ingest, typing, pair state, gauges, samples, archive."""
