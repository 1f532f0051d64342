"""Structured Streaming jobs: registry extracts and manual point fixes as they land."""

__all__ = [
]
