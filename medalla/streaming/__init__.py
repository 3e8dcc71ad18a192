"""Structured Streaming forms of the landing and step-status jobs."""
