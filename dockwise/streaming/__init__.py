"""Structured Streaming jobs: station traffic and the newest station list."""
