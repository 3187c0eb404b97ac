"""Structured Streaming: landed-file streams, stream scoring, ingest-once."""
