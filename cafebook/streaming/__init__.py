"""Structured Streaming forms of the intake jobs and arrival reports."""
