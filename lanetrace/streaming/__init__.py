"""Structured Streaming jobs that incrementally update tables as telemetry arrives."""
