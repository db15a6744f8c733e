"""Incremental runs on Structured Streaming: continuous roll-ups and resumable matching."""
