"""Feeds, message transports and the input tables."""
