"""Structured Streaming jobs with restartable, replay-safe sinks."""
