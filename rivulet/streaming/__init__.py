"""Structured Streaming jobs: the flagship per-minute stream, keyed state
jobs, resumable counts, and user-defined stream sources and sinks."""
