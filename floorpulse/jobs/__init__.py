"""Batch jobs for log monitoring and table maintenance."""
