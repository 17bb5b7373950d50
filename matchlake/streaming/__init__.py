"""Structured Streaming versions of the landing, loading and monitoring jobs."""
