"""Structured Streaming jobs: live moments, per-tick changelogs, volatility and serving upserts."""

__all__ = []
