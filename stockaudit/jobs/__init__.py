"""Batch jobs that modify stored tables. Each update is atomic, so jobs are safe to restart."""
