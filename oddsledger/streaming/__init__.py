"""Structured Streaming versions of the publishing, signal and audit jobs."""
