"""Structured Streaming forms of the jobs, and a keyed-state processor."""
