"""Structured Streaming: scoring messages, running aggregates, and the
append and changelog sinks that keep results exactly once."""
