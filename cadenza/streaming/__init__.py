"""Structured Streaming jobs: hourly lookup status, release-date upserts,
assistant answers and index appends, each restartable from its checkpoint."""
