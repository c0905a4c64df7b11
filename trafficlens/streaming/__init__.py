"""Structured Streaming jobs that keep all-time summaries current as log files land."""
