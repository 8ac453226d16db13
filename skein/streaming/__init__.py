"""Structured Streaming: table sources, idempotent sinks and the message-feed stream jobs."""
