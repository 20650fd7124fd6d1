"""Streaming forms of the warehouse operators (Structured Streaming)."""
