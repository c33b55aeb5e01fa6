"""Structured Streaming ingestion of climate-survey submissions."""
