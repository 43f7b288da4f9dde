"""Structured Streaming jobs that consume the poll logs and message topics."""
