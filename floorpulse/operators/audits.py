"""Audits for silent data loss and duplication between devices and metrics."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from floorpulse.functions import json_text
from floorpulse.functions.epochs import DAY, HOUR, MINUTE, slot, floor_to_interval
from floorpulse.functions.readings import present
from floorpulse.operators.decode import decode, decode_utf8_strict
from floorpulse.operators.metrics import METRIC_KEYS, METRIC_MEASURES
from floorpulse.operators.sequences import with_running_aggregates
from floorpulse.operators.skew import join_lookup
from floorpulse.schema import LATENESS_SECONDS, READING_FIELDS, WINDOW_SECONDS
from floorpulse.sources.storage import checkpointed

ALLOWED_LATENESS_CANDIDATES = (0, 60, 300, 600, 1800, 3600, 21600, 86400)


def profile_payload_schema(deliveries: DataFrame) -> DataFrame:
    """Profile top-level keys and JSON types in valid payloads: frequency, first and last seen.

    A fleet sends few distinct message shapes, so deliveries are counted per shape before the
    shuffle and only the distinct shapes are validated and parsed.
    """
    shape = col("shape")
    shapes = deliveries.groupBy(
        json_text.normalize_to_shape(decode_utf8_strict("payload")).alias("shape")
    ).agg(
        count("*").alias("message_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    # Add a null sentinel member to every valid payload, so its count gives the payload total.
    sentinel = array(lit(None).cast("struct<key_name:string,json_type:string>"))
    members = when(
        json_text.is_object(shape), concat(json_text.member_types(shape), sentinel)
    )
    key_stats = checkpointed(
        shapes.select("*", inline(members))
        .groupBy("key_name", "json_type")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    payload_count = (
        key_stats.filter(~present("key_name")).select("message_count").scalar()
    )
    return key_stats.filter(present("key_name")).select(
        "key_name",
        "json_type",
        col("key_name").isin(*READING_FIELDS).alias("is_declared"),
        "message_count",
        (col("message_count") / payload_count).alias("share"),
        "first_seen",
        "last_seen",
    )


def count_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Count deliveries that duplicate an earlier topic and payload, by ``qos`` and ``dup_flag``.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    group_keys = ("qos", "dup_flag")
    digest_counts = deliveries.groupBy(
        "topic", sha2("payload", 256).alias("digest"), *group_keys
    ).agg(
        count("*").alias("copies"),
        F.min(struct("received_at", "delivery_id")).alias("first"),
    )
    has_original = col("first") == F.min("first").over(
        Window.partitionBy("topic", "digest")
    )
    return (
        digest_counts.withColumn("repeats", col("copies") - has_original.cast("int"))
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("delivery_count"),
            F.sum("repeats").alias("repeat_count"),
        )
        .withColumn("repeat_share", col("repeat_count") / col("delivery_count"))
    )


def audit_data_loss(records: DataFrame) -> DataFrame:
    """Count records that are excluded from the metrics or incomplete, per hour of log time."""
    decoded = decode(
        records.withColumn("has_value", present("log_value")),
        keep=["log_time", "has_value"],
    )
    has_fields = reduce(or_, map(present, READING_FIELDS))
    is_usable = present("timestamp") & (col("timestamp") >= 0)
    categories = {
        "no_value": ~col("has_value"),
        "no_fields": col("has_value") & ~has_fields,
        "no_time": has_fields & ~is_usable,
        "usable": is_usable,
        "defaulted": is_usable & ~present(*METRIC_MEASURES),
        "unkeyed": is_usable & ~present(*METRIC_KEYS),
    }
    return decoded.groupBy(
        floor_to_interval(unix_seconds("log_time"), HOUR).alias("hour_start")
    ).agg(
        count("*").alias("record_count"),
        *[count_if(condition).alias(name) for name, condition in categories.items()],
    )


def estimate_late_data_loss(
    records: DataFrame,
    lateness_candidates: Sequence[int] = ALLOWED_LATENESS_CANDIDATES,
    window_seconds: int = WINDOW_SECONDS,
    batch_seconds: int = MINUTE,
) -> DataFrame:
    """Estimate the dropped records and affected windows for each allowed lateness.

    Records are grouped into micro-batches by log time. A record is dropped when its window ends
    at or before the watermark: the maximum event time of earlier batches minus the lateness.
    """
    decoded = decode(records, [*METRIC_KEYS, "timestamp"], keep=["log_time"])
    batch_windows = checkpointed(
        decoded.filter(col("timestamp") >= 0)
        .groupBy(
            slot(unix_seconds("log_time"), batch_seconds).alias("batch"),
            ((slot("timestamp", window_seconds) + 1) * window_seconds).alias(
                "window_end"
            ),
            *METRIC_KEYS,
        )
        .agg(count("*").alias("records"), F.max("timestamp").alias("newest"))
    )
    batches = batch_windows.groupBy("batch").agg(F.max("newest").alias("newest"))
    max_event_times = with_running_aggregates(
        batches, [], "batch", [DAY / batch_seconds], newest=F.max
    )
    lateness = col("newest_before") - col("window_end")
    loss_columns = {
        delay: f"lost_{index}" for index, delay in enumerate(lateness_candidates)
    }
    record_count = col("records")
    windows = (
        join_lookup(
            batch_windows, max_event_times.select("batch", "newest_before"), ["batch"]
        )
        .groupBy("window_end", *METRIC_KEYS)
        .agg(
            F.sum(record_count).alias("records"),
            *[
                F.sum(when(lateness >= delay, record_count)).alias(name)
                for delay, name in loss_columns.items()
            ],
        )
    )
    loss_summaries = [
        struct(
            lit(delay).alias("delay_seconds"),
            zeroifnull(F.sum("records")).alias("record_count"),
            zeroifnull(F.sum(name)).alias("lost_records"),
            (zeroifnull(F.sum(name)) / F.sum("records")).alias("lost_share"),
            count(name).alias("affected_windows"),
        )
        for delay, name in loss_columns.items()
    ]
    return windows.agg(array(*loss_summaries).alias("outcomes")).select(
        inline("outcomes")
    )


def reconcile_outputs(
    cleaned: DataFrame,
    metrics: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Reconcile each machine's cleaned row count with the metrics.

    A row is accounted for if it has no valid event time, is in an open window, or is counted in
    the metrics. Any remainder of ``cleaned_rows`` was dropped as late data.
    """
    event_epoch = unix_seconds("event_timestamp")
    watermark = cleaned.agg(F.max(event_epoch) - lateness_seconds).scalar()
    has_event_time = event_epoch.isNotNull() & (event_epoch >= 0)
    is_window_open = (
        slot(event_epoch, window_seconds) + 1
    ) * window_seconds > watermark
    reading_counts = cleaned.select(
        "machine_id",
        lit(1).alias("cleaned_rows"),
        (~has_event_time).cast("int").alias("timeless_rows"),
        (has_event_time & is_window_open).cast("int").alias("open_rows"),
    )
    window_counts = metrics.select(
        "machine_id",
        lit(1).alias("window_rows"),
        col("record_count").alias("counted_rows"),
    )
    combined = reading_counts.unionByName(window_counts, allowMissingColumns=True)
    totals = [
        F.sum(zeroifnull(name)).alias(name)
        for name in combined.drop("machine_id").columns
    ]
    return combined.groupBy("machine_id").agg(*totals)
