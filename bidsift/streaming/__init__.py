"""Structured Streaming versions of the ingest, labelling, scoring and monitoring jobs."""
