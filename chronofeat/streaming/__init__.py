"""Structured Streaming versions of the ingest, upsert and feature jobs."""
