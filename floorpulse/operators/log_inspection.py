"""Log inspection: partition offset ranges, record samples, offset gaps and throughput."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    length,
    lit,
    map_from_arrays,
    max_by,
    shiftright,
    try_element_at,
    unix_seconds,
    when,
    zeroifnull,
)

from floorpulse.functions import json_text
from floorpulse.functions.epochs import HOUR, MINUTE, slot, floor_to_interval
from floorpulse.functions.readings import present
from floorpulse.operators.decode import decode_utf8_strict
from floorpulse.operators.positions import filter_by_topic, filter_by_offset_ranges
from floorpulse.operators.sequences import with_previous_row
from floorpulse.operators.skew import top_n_per_group
from floorpulse.schema import LOG_PARTITION, LOG_POSITION, READINGS_TOPIC

SAMPLE_SIZE = 30


def partition_offset_ranges(
    records: DataFrame, target_topic: str = READINGS_TOPIC
) -> DataFrame:
    """Return each non-empty partition with its first offset and exclusive end offset."""
    partition_stats = records.groupBy(*LOG_PARTITION).agg(
        F.min("log_offset").alias("first_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
        count("*").alias("record_count"),
        F.max("log_time").alias("last_log_time"),
    )
    return partition_stats.select(
        *LOG_PARTITION,
        (col("topic") == target_topic).alias("is_target"),
        count("*").over(Window.partitionBy("topic")).alias("partition_count"),
        *partition_stats.drop(*LOG_PARTITION).columns,
    )


def sample_latest_records(
    records: DataFrame, topic: str = READINGS_TOPIC, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return up to ``sample_size`` of a topic's latest records, round-robin across partitions.

    Records are selected by offset alone. The selected offsets are then pushed down as a filter
    on the scan that reads the values, so it can skip nearly all of the log.
    """
    records = filter_by_topic(records, topic)
    latest_offsets = top_n_per_group(
        records.select(*LOG_POSITION),
        ["log_partition"],
        [desc("log_offset")],
        sample_size,
        "tail_rank",
    )
    sampled_rows = latest_offsets.orderBy("tail_rank", "log_partition").take(
        sample_size
    )
    rank_map = map_from_arrays(
        lit([f"{row.log_partition}:{row.log_offset}" for row in sampled_rows]).cast(
            "array<string>"
        ),
        lit([row.tail_rank for row in sampled_rows]).cast("array<int>"),
    )
    return (
        records.filter(col("log_offset").isin([row.log_offset for row in sampled_rows]))
        .select(
            *LOG_POSITION,
            try_element_at(rank_map, concat_ws(":", *LOG_POSITION)).alias("tail_rank"),
            "log_time",
            length("log_value").cast("long").alias("value_bytes"),
            decode_utf8_strict("log_value").alias("value_text"),
        )
        .filter(present("tail_rank"))
    )


def find_first_decodable_records(records: DataFrame, head: int = 256) -> DataFrame:
    """Return each partition's first valid JSON record and the count of decode failures before it.

    Scans the first ``head`` offsets of each partition, then exponentially larger batches for
    partitions with no match yet. ``is_topic_sample`` flags each topic's lowest-numbered partition
    that has a valid record.
    """
    offset = col("log_offset")
    offset_bounds = (
        records.groupBy(*LOG_PARTITION).agg(F.min(offset), F.max(offset) + 1).collect()
    )
    scan_ranges = {
        (topic, partition): range(first, end)
        for topic, partition, first, end in offset_bounds
    }
    pending, batch_size = dict(scan_ranges), head
    while pending:
        batch = filter_by_offset_ranges(
            records, {key: offsets[:batch_size] for key, offsets in pending.items()}
        )
        decodable = batch.filter(json_text.is_json(decode_utf8_strict("log_value")))
        for *key, first in (
            decodable.groupBy(*LOG_PARTITION).agg(F.min(offset)).collect()
        ):
            scan_ranges[*key] = range(scan_ranges[*key].start, first + 1)
            del pending[*key]
        pending = {
            key: offsets[batch_size:]
            for key, offsets in pending.items()
            if offsets[batch_size:]
        }
        batch_size *= 8

    text = decode_utf8_strict("last_value")
    is_decodable = coalesce(json_text.is_json(text), lit(False))
    first_records = (
        filter_by_offset_ranges(records, scan_ranges)
        .groupBy(*LOG_PARTITION)
        .agg(
            F.max(offset).alias("log_offset"),
            max_by("log_value", offset).alias("last_value"),
            count("*").alias("n_read"),
        )
        .select(
            *LOG_PARTITION,
            when(is_decodable, offset).alias("log_offset"),
            when(is_decodable, text).alias("value_text"),
            (col("n_read") - is_decodable.cast("long")).alias("failed_before"),
        )
    )
    decodable_partition = when(present("log_offset"), col("log_partition"))
    min_partition = F.min(decodable_partition).over(Window.partitionBy("topic"))
    return first_records.withColumn(
        "is_topic_sample", min_partition.eqNullSafe(col("log_partition"))
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return missing offset ranges between consecutive records, with the surrounding log times."""
    offset = col("log_offset")
    previous_offset = col("previous.log_offset")
    gaps = with_previous_row(
        records.select(*LOG_PARTITION, "log_offset", "log_time"),
        LOG_PARTITION,
        order=["log_offset"],
        columns=["log_offset", "log_time"],
        blocks=[shiftright(offset, 18), shiftright(offset, 38)],
        keep=offset - 1 > previous_offset,
    )
    return gaps.select(
        *LOG_PARTITION,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        col("previous.log_time").alias("time_before"),
        col("log_time").alias("time_after"),
    )


def hourly_throughput(records: DataFrame) -> DataFrame:
    """Return record count, bytes, peak per-minute rate and topic share per partition and hour."""
    epoch_seconds = unix_seconds("log_time")
    value_bytes = zeroifnull(length("log_value")).cast("long")
    minute_stats = records.groupBy(
        *LOG_PARTITION,
        floor_to_interval(epoch_seconds, HOUR).alias("hour_start"),
        slot(epoch_seconds, MINUTE),
    ).agg(
        count("*").alias("records"),
        F.sum(value_bytes).alias("bytes"),
        F.max(value_bytes).alias("largest"),
    )
    hourly_stats = minute_stats.groupBy(*LOG_PARTITION, "hour_start").agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("largest").alias("max_bytes"),
        F.max("records").alias("peak_per_minute"),
    )
    topic_record_count = F.sum("record_count").over(
        Window.partitionBy("topic", "hour_start")
    )
    return hourly_stats.withColumn(
        "topic_share", col("record_count") / topic_record_count
    )
