"""Structured Streaming jobs that keep the monthly outputs current."""
