"""Structured Streaming jobs that incrementally update scores, topics and dashboards."""
