"""Structured Streaming jobs (ingest, detect) and batch replays of their semantics."""
