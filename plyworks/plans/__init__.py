"""Idempotent batch jobs that wire together sources, operators and sinks."""
