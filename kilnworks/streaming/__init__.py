"""Structured Streaming jobs: sensor file ingest and request / reply scoring."""
