"""Structured Streaming jobs: export ingest and per-customer state from arriving files."""
