"""Structured Streaming jobs: running counts with restartable output logs,
stream deduplication on the state store, watermarked hourly counts."""
