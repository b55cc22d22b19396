"""Structured Streaming forms of the jobs and replay-safe sinks."""
