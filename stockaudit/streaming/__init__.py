"""Structured Streaming jobs that incrementally update stored tables as postings and order changes arrive."""
