"""Structured Streaming jobs: sources, stateful operators and idempotent sinks."""
