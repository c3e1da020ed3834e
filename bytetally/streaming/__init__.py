"""Structured Streaming parts of the speed layer."""
