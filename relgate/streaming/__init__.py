"""Structured Streaming jobs over the subscription log and relationship change requests."""
