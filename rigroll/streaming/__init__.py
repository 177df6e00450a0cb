"""Incremental versions of the jobs, driven by Structured Streaming."""
