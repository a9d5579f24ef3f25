"""Structured Streaming jobs that incrementally update graphs, matchings and claim verdicts."""
