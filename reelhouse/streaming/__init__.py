"""Structured Streaming forms of the catalogue jobs (file streams, exactly-once progress)."""
