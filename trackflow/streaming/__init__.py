"""Structured Streaming versions of the catalogue jobs, for pages and documents that arrive continuously."""
