"""Structured Streaming versions of the reports and line-level jobs."""
