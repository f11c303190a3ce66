"""Incremental loading driven by the landing log, with Structured Streaming."""
