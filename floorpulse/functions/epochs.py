"""Unix timestamp arithmetic, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, floor, timestamp_seconds

MINUTE = 60
HOUR = 3600
DAY = 86400


def to_epoch_seconds(iso_timestamp: str) -> int:
    """Convert an ISO date or datetime to epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_timestamp)
    return int(parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).timestamp())


def slot(value: Column | str, width: float) -> Column:
    """Return the bucket index ``floor(value / width)``, which is negative for negative values."""
    column = col(value) if isinstance(value, str) else value
    return floor(column / width)


def floor_to_interval(epoch_seconds: Column | str, width: int) -> Column:
    """Return the start timestamp of the epoch-aligned interval containing ``epoch_seconds``."""
    return timestamp_seconds(slot(epoch_seconds, width) * width)


def utc_day(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(slot(epoch_seconds, DAY).cast("int"))
