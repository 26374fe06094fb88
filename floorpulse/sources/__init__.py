"""Data I/O: input tables, message logs, sinks and shared storage."""
