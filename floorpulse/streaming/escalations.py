"""Correlate errors with subsequent maintenance requests.

A stream-stream join would pair every error with every nearby request, and a failing machine
reports both every second. Instead, Spark's state store buffers each error until the watermark
passes its lookahead window (30 minutes by default). Requests are then counted with running sums.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    session_window,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from floorpulse.functions.readings import has_error, present
from floorpulse.operators.sequences import with_trailing_aggregates
from floorpulse.schema import LATENESS_SECONDS, NEEDS_MAINTENANCE
from floorpulse.sources.versioned import VersionedTable
from floorpulse.streaming.event_time import with_watermark
from floorpulse.streaming.table_writers import stateful_batch_writer

# Error codes are never empty, so the empty string is a safe sentinel for a maintenance request.
_MAINTENANCE_REQUEST_MARKER = ""


def escalation_writer(
    readings: DataFrame,
    escalations: VersionedTable,
    recent_requests: VersionedTable,
    within_seconds: int = 1800,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataStreamWriter:
    """Return a writer that appends each finalized error to ``escalations``, matched or not.

    Each row counts the machine's requests 1 to ``within_seconds`` seconds after the error and
    records the time of the first. ``recent_requests`` holds query state and must be kept or reset
    together with the checkpoint.
    """
    event_codes = array(
        when(has_error(), col("error_code")),
        when(col("status") == NEEDS_MAINTENANCE, _MAINTENANCE_REQUEST_MARKER),
    )
    # Each session holds a single second's events and is emitted when the watermark reaches its end.
    gap_duration = when(
        col("code") == _MAINTENANCE_REQUEST_MARKER, "1 second"
    ).otherwise(f"{within_seconds + 1} seconds")
    finalized_events = (
        with_watermark(readings.filter(present("machine_id")), lateness_seconds)
        .select(
            "event_time",
            "machine_id",
            col("timestamp").cast("long").alias("second"),
            explode(array_compact(event_codes)).alias("code"),
        )
        .groupBy(
            session_window("event_time", gap_duration), "machine_id", "second", "code"
        )
        .count()
        .select("machine_id", "second", "code")
    )
    step = partial(_advance, within_seconds=within_seconds)
    return stateful_batch_writer(finalized_events, step, escalations, recent_requests)


def _advance(
    events: DataFrame, recent_requests: DataFrame | None, within_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the results for finalized errors and the requests buffered errors may still match."""
    if recent_requests is not None:
        events = events.unionByName(recent_requests)
    is_request = col("code") == _MAINTENANCE_REQUEST_MARKER
    # Negating time turns the lookahead into a trailing window whose max is the earliest request.
    reversed_events = events.withColumns(
        {
            "position": -col("second"),
            "requests": is_request.cast("long"),
            "request_position": when(is_request, -col("second")),
        }
    )
    with_request_stats = with_trailing_aggregates(
        reversed_events,
        ["machine_id"],
        "position",
        within_seconds,
        sums=["requests"],
        maxima=["request_position"],
    )
    max_event_time = events.agg(F.max("second")).scalar()
    return (
        with_request_stats.filter(~is_request).select(
            "machine_id",
            timestamp_seconds("second").alias("error_at"),
            col("code").alias("error_code"),
            col("trailing_requests").alias("request_count"),
            timestamp_seconds(-col("trailing_request_position")).alias(
                "first_request_at"
            ),
        ),
        events.filter(is_request & (col("second") > max_event_time - within_seconds)),
    )
