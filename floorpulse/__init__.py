"""Machine telemetry on Spark: from raw device messages to metrics, alerts and models."""

__version__ = "0.1.0"
