"""Structured Streaming jobs over arriving events and assignments."""
