"""Structured Streaming forms of the jobs: checkpointed file streams and idempotent sinks."""
