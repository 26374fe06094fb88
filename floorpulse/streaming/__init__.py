"""Structured Streaming jobs and the stateful transformations they run."""
