"""Structured Streaming jobs over the sensor topic, with checkpointed idempotent sinks."""
