"""Event time and watermarks for streams of readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from floorpulse.operators.decode import with_event_time
from floorpulse.schema import LATENESS_SECONDS


def with_watermark(
    readings: DataFrame,
    lateness_seconds: float = LATENESS_SECONDS,
    first_second: int = 1,
) -> DataFrame:
    """Keep readings at or after ``first_second`` and add a watermarked ``event_time`` column.

    The watermark starts at the Unix epoch, so earlier timestamps would always be late. They come
    from clocks that were reset.
    """
    events = with_event_time(readings.filter(col("timestamp") >= first_second))
    return events.withWatermark(
        "event_time", f"{round(lateness_seconds * 1000)} milliseconds"
    )
