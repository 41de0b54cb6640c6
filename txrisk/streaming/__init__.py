"""Structured Streaming jobs over the payments feed and scoring requests."""
