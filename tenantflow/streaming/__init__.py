"""Structured Streaming jobs: idempotent micro-batch sinks, the stream ingest with its
durable quota, sink fan-out, per-batch metrics, staging discovery and traffic reports."""
