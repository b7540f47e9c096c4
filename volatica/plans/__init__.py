"""Runnable jobs over a folder of landed tables, and SQL stating their expected rows for tests."""
