"""Structured Streaming jobs that incrementally update tables as sign-ups and changes arrive."""
