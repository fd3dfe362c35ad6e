"""Structured Streaming jobs: scoring, targeting, score-log evaluation and CSV ingest."""
