"""Structured Streaming: landing, checkpointed ingest and event-time streams."""
