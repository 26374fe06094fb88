"""Sessionization of machine readings, and inactivity alerts."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    session_window,
    struct,
    timestamp_seconds,
    zeroifnull,
)

from floorpulse.functions.epochs import HOUR
from floorpulse.functions.readings import has_error, present
from floorpulse.schema import LATENESS_SECONDS
from floorpulse.streaming.event_time import with_watermark

# Start session window queries with these settings. Each task then merges sessions locally before
# the shuffle, so even the busiest machine shuffles a few rows per task instead of all its readings.
SESSION_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def reporting_sessions(
    readings: DataFrame,
    gap_seconds: int = 600,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Aggregate reading, error, unit and defect counts per machine session.

    A session ends ``gap_seconds`` after its last reading.
    """
    aggregates = {
        "record_count": count("*"),
        "error_count": count_if(has_error()),
        "total_units": F.sum(zeroifnull("production_count")),
        "total_defects": F.sum(zeroifnull("defect_count")),
    }
    return (
        _group_by_session(readings, gap_seconds, lateness_seconds)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(
            "machine_id",
            col("session_window.start").alias("session_start"),
            col("session_window.end").alias("session_end"),
            *aggregates,
        )
    )


def silence_alerts(
    readings: DataFrame,
    silence_seconds: int = 6 * HOUR,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Emit one alert each time a machine sends no readings for ``silence_seconds``.

    The end of an open session window acts as the timeout. Readings from other machines advance the
    watermark past it, so the alert fires even if the machine never reports again.
    """
    # A reading exactly at the timeout still prevents the alert, so the watermark must pass it.
    sessions = _group_by_session(readings, silence_seconds, lateness_seconds + 0.5)
    return sessions.agg(F.max(struct("timestamp", "location")).alias("last")).select(
        "machine_id",
        timestamp_seconds("last.timestamp").alias("last_seen_at"),
        col("session_window.end").alias("alert_at"),
        "last.location",
    )


def _group_by_session(
    readings: DataFrame, gap_seconds: int, lateness_seconds: float
) -> GroupedData:
    events = with_watermark(readings.filter(present("machine_id")), lateness_seconds)
    return events.groupBy(
        session_window("event_time", f"{gap_seconds} seconds"), "machine_id"
    )
