"""Structured Streaming jobs: trip ingest with dead letters, net flow, flow materialization."""
