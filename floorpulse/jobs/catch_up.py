"""Batch job to process the backlog of a stalled consumer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from floorpulse.jobs.metrics_table import merge_metrics
from floorpulse.operators.consumers import get_latest_commits
from floorpulse.operators.decode import decode
from floorpulse.operators.metrics import METRIC_FIELDS, window_metrics
from floorpulse.operators.positions import (
    get_end_positions,
    filter_from_positions,
    filter_by_topic,
    create_positions_df,
    filter_before_positions,
)
from floorpulse.schema import READINGS_TOPIC
from floorpulse.sources.versioned import VersionedTable


def get_committed_offsets(
    commits: DataFrame, group_id: str, topic: str = READINGS_TOPIC
) -> DataFrame:
    """Return a consumer group's latest committed offset for each partition of a topic."""
    group_commits_df = filter_by_topic(commits, topic).filter(
        col("group_id") == group_id
    )
    return get_latest_commits(group_commits_df).select("log_partition", "next_offset")


def catch_up(
    records: DataFrame,
    start_offsets: DataFrame | Mapping[int, int],
    metrics_table: VersionedTable,
    offsets_table: VersionedTable,
) -> None:
    """Merge metrics for one topic's records from ``start_offsets`` onward, then save the offsets.

    Partitions without a start offset are read from the beginning. End offsets are captured first,
    so records arriving during the run are left for the next one. The end offsets are committed
    together with the metric rows, and later runs never rewind past them. Each record is therefore
    counted exactly once, even if a run is repeated or fails between its two writes.
    """
    spark = records.sparkSession
    if not isinstance(start_offsets, Mapping):
        start_offsets = dict(
            start_offsets.select("log_partition", "next_offset").collect()
        )
    processed_offsets = {
        int(partition): offset
        for partition, offset in metrics_table.all_progress().items()
    }
    end_offsets = dict(get_end_positions(records).collect())
    backlog_df = filter_from_positions(
        records,
        create_positions_df(
            spark, _merge_max_offsets(start_offsets, processed_offsets)
        ),
    )
    backlog_df = filter_before_positions(
        backlog_df, create_positions_df(spark, end_offsets)
    )
    next_offsets = _merge_max_offsets(end_offsets, processed_offsets)
    progress = {str(partition): offset for partition, offset in next_offsets.items()}
    merge_metrics(
        metrics_table, window_metrics(decode(backlog_df, METRIC_FIELDS)), progress
    )
    offsets_table.replace(create_positions_df(spark, {**start_offsets, **next_offsets}))


def _merge_max_offsets(
    left: Mapping[int, int], right: Mapping[int, int]
) -> dict[int, int]:
    """Merge two offset maps, keeping the highest offset for each partition."""
    return dict(sorted([*left.items(), *right.items()]))
