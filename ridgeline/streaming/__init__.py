"""Structured Streaming jobs: incremental typed ingest and running per-device means."""
