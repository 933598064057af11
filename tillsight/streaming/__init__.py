"""Structured Streaming jobs that keep the line tables and reports current as receipt
lines arrive."""
