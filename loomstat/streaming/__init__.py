"""Structured Streaming queries, keyed merges and exactly-once result tables."""
