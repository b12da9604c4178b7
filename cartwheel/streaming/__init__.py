"""Structured Streaming jobs that keep the marts current as rows arrive."""
