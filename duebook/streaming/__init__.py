"""Structured Streaming jobs that keep receivables tables current as rows arrive."""
