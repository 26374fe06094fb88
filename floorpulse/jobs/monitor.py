"""Monitoring job: inspect the message log before processing starts."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from floorpulse.operators.log_inspection import (
    SAMPLE_SIZE,
    partition_offset_ranges,
    sample_latest_records,
)
from floorpulse.schema import LOG_PARTITION, READINGS_TOPIC
from floorpulse.sources.logs import MessageLog
from floorpulse.sources.storage import checkpointed

logger = logging.getLogger(__name__)

# Ranges spanning at most this many offsets in total fit in a single small task.
_KEPT_OFFSETS = 20_000


@dataclass(frozen=True)
class LogReport:
    """Result of inspecting the message log.

    Attributes:
        partitions: Offset ranges for the partitions of every topic.
        partition_count: Number of non-empty partitions in the target topic.
        end_offset_total: Sum of those partitions' end offsets, which grows as messages arrive.
        sample: The latest records in the target topic.
        first_message: The text of the first sampled record that is valid JSON, if any.
    """

    partitions: DataFrame
    partition_count: int
    end_offset_total: int
    sample: list[Row]
    first_message: str | None

    @property
    def target_exists(self) -> bool:
        """Whether the target topic has any records."""
        return self.partition_count > 0


def monitor_log(
    spark: SparkSession,
    log: MessageLog,
    topic: str = READINGS_TOPIC,
    sample_size: int = SAMPLE_SIZE,
) -> LogReport:
    """Log and return the available topics and the target topic's end offsets and latest records.

    The full log is scanned once for counts; the sample is read from the target's latest offsets.
    A missing target topic is reported but not sampled. Read errors propagate to the caller.
    """
    partitions = checkpointed(partition_offset_ranges(log.read(spark), topic))
    extents = sorted(partitions.collect())
    target_extents = [extent for extent in extents if extent.is_target]
    end_offsets = {extent.log_partition: extent.end_offset for extent in target_extents}
    logger.info("Topics in the log: %s", sorted({extent.topic for extent in extents}))
    if not end_offsets:
        logger.warning("Topic %s does not exist or has no records", topic)
        return LogReport(partitions, 0, 0, [], None)

    logger.info("Topic %s exists; end offsets by partition: %s", topic, end_offsets)
    tails_df = _read_partition_tails(
        spark, log, target_extents[:sample_size], sample_size
    )
    latest_df = sample_latest_records(tails_df, topic, sample_size)
    sample = latest_df.orderBy("tail_rank", "log_partition").take(sample_size)
    positions = [(record.log_partition, record.log_offset) for record in sample]
    logger.info(
        "Sampled its %d newest records, at (partition, offset) %s",
        len(sample),
        positions,
    )
    return LogReport(
        partitions,
        len(end_offsets),
        sum(end_offsets.values()),
        sample,
        _get_first_message(sample),
    )


def _read_partition_tails(
    spark: SparkSession, log: MessageLog, extents: list[Row], size: int
) -> DataFrame:
    """Read at least the last ``size`` records per partition, widening the range over offset gaps.

    Small ranges are read once and checkpointed to a single partition, so counting, ranking and
    sampling need no shuffle. Large ranges may cover much of the log, so they are not materialized.
    """
    full_ranges = {
        extent[:2]: range(extent.first_offset, extent.end_offset) for extent in extents
    }
    ranges = {key: offsets[-2 * size :] for key, offsets in full_ranges.items()}
    while True:
        tails_df = log.read_ranges(spark, ranges)
        if (
            sum(offsets.stop - offsets.start for offsets in ranges.values())
            <= _KEPT_OFFSETS
        ):
            # Checkpointing drops the partitioning metadata; coalesce(1) restores it.
            tails_df = checkpointed(tails_df.repartition(1)).coalesce(1)
        counts = {
            row[:2]: row[2]
            for row in tails_df.groupBy(*LOG_PARTITION).count().collect()
        }
        keys_to_widen = [
            key
            for key in ranges
            if counts.get(key, 0) < size and ranges[key] != full_ranges[key]
        ]
        if not keys_to_widen:
            return tails_df
        ranges |= {
            key: full_ranges[key][-8 * len(ranges[key]) :] for key in keys_to_widen
        }


def _get_first_message(sample: list[Row]) -> str | None:
    for record in sample:
        position = f"partition {record.log_partition}, offset {record.log_offset}"
        try:
            json.loads(record.value_text or "")
        except (ValueError, RecursionError) as exc:
            logger.warning("The record at %s does not decode: %s", position, exc)
        else:
            logger.info("The record at %s reads %s", position, record.value_text)
            return record.value_text
    return None
