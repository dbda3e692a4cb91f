"""Structured Streaming jobs over a landing area of fetch-log files."""

__all__ = [
]
