"""Structured Streaming: landing feeds, watching them, publishing messages."""
