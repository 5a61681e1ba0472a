"""Continuous ingestion of landings with Structured Streaming."""
