"""Windowed aggregations over streaming readings. Each window is emitted once, after it closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide

from floorpulse.functions.readings import has_error, null_if_out_of_range
from floorpulse.operators.metrics import (
    METRIC_FIELDS,
    flatten_window,
    summarize_windows,
    tumbling_window,
)
from floorpulse.schema import LATENESS_SECONDS, WINDOW_SECONDS
from floorpulse.streaming.event_time import with_watermark


def closed_window_metrics(
    readings: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    skip_missing: bool = False,
    deduplicate: bool = False,
) -> DataFrame:
    """Compute tumbling-window metrics per machine and location.

    A window closes once the maximum event time passes its end by ``lateness_seconds``; late
    readings for a closed window are dropped. With ``deduplicate``, readings with the same machine,
    timestamp, location and four measurements are counted once, regardless of record ID.
    Deduplication state is retained until the window closes.
    """
    if not deduplicate:
        watermarked_df = with_watermark(readings, lateness_seconds, first_second=0)
        return summarize_windows(
            watermarked_df, tumbling_window(window_seconds), skip_missing=skip_missing
        )
    # Unlike dropDuplicates, an aggregation collapses bursts of duplicates before the shuffle.
    watermarked_df = with_watermark(readings, lateness_seconds)
    deduplicated_df = watermarked_df.groupBy(
        tumbling_window(window_seconds), *METRIC_FIELDS
    ).count()
    return summarize_windows(deduplicated_df, "window", skip_missing=skip_missing)


def sliding_location_metrics(
    readings: DataFrame,
    window_seconds: int = 900,
    slide_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Aggregate readings, machines, errors, temperature and vibration by location and sliding window.

    Structured Streaming does not support distinct counts. Pre-aggregating by machine gives an
    exact machine count and partitions a large location's state by machine to avoid skew.
    """
    window = F.window(
        "event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    per_machine_df = (
        with_watermark(readings, lateness_seconds)
        .groupBy(window, "location", "machine_id")
        .agg(
            count("*").alias("records"),
            count_if(has_error()).alias("errors"),
            F.sum(null_if_out_of_range("temperature")).alias("temperature_sum"),
            count(null_if_out_of_range("temperature")).alias("temperatures"),
            F.max(null_if_out_of_range("vibration")).alias("vibration"),
        )
    )
    return flatten_window(
        per_machine_df.groupBy("window", "location").agg(
            F.sum("records").alias("record_count"),
            count("machine_id").alias("machine_count"),
            F.sum("errors").alias("error_count"),
            try_divide(F.sum("temperature_sum"), F.sum("temperatures")).alias(
                "avg_temperature"
            ),
            F.max("vibration").alias("max_vibration"),
        )
    )
