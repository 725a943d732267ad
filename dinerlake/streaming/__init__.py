"""Structured Streaming jobs that keep the live views current."""
