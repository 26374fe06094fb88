"""Consumer positions in one topic: rows of ``log_partition`` and the ``next_offset`` to read."""

import math
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import batched
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from floorpulse.operators.skew import join_lookup
from floorpulse.schema import LOG_PARTITION, READINGS_TOPIC

OffsetRanges = Mapping[tuple[str, int], range]

MAX_PARTITION_PREDICATES = 64
_MAX_OFFSET = 2**63 - 1


def filter_by_topic(records: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Return the records of one topic, using an exact, case-sensitive match."""
    return records.filter(col("topic") == topic)


def create_positions_df(spark: SparkSession, offsets: Mapping[int, int]) -> DataFrame:
    """Create a positions DataFrame from a mapping of partition to offset."""
    columns = [
        pa.array(values, pa.int64()) for values in (offsets.keys(), offsets.values())
    ]
    return spark.createDataFrame(pa.table(columns, ["log_partition", "next_offset"]))


def get_end_positions(records: DataFrame) -> DataFrame:
    """Return each partition's end position (last offset + 1)."""
    return records.groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias("next_offset")
    )


def filter_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return records at or after their partition's position, keeping all unlisted partitions."""
    ranges = {
        (partition,): range(start, _MAX_OFFSET)
        for partition, start in _collect_positions(positions)
    }
    return _apply_offset_ranges(records, ["log_partition"], ranges, keep_unlisted=True)


def filter_before_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return records before their partition's position, dropping unlisted partitions."""
    ranges = {
        (partition,): range(-_MAX_OFFSET, end)
        for partition, end in _collect_positions(positions)
    }
    return _apply_offset_ranges(records, ["log_partition"], ranges)


def filter_by_offset_ranges(records: DataFrame, ranges: OffsetRanges) -> DataFrame:
    """Return records within the given offset range of each listed partition."""
    return _apply_offset_ranges(records, LOG_PARTITION, ranges)


def _collect_positions(positions: DataFrame) -> list[Row]:
    return positions.select("log_partition", "next_offset").collect()


def _apply_offset_ranges(
    records: DataFrame,
    keys: Sequence[str],
    ranges: Mapping[tuple, range],
    keep_unlisted: bool = False,
) -> DataFrame:
    """Filter records by offset range, using predicate pushdown so the scan can skip files.

    With more than ``MAX_PARTITION_PREDICATES`` ranges, similar ranges share one coarse predicate
    and a join applies the exact bounds.
    """
    offset = col("log_offset")

    def in_partitions(partitions: Collection[tuple]) -> Column:
        key_values = (
            {partition[index] for partition in partitions} for index in range(len(keys))
        )
        return reduce(
            and_,
            (col(key).isin(sorted(values)) for key, values in zip(keys, key_values)),
        )

    def build_predicate(partitions: Collection[tuple]) -> Column:
        start = min(ranges[partition].start for partition in partitions)
        stop = max(ranges[partition].stop for partition in partitions)
        return in_partitions(partitions) & (offset >= start) & (offset < stop)

    sorted_partitions = sorted(
        ranges, key=lambda key: (ranges[key].start, ranges[key].stop)
    )
    ranges_per_predicate = max(1, math.ceil(len(ranges) / MAX_PARTITION_PREDICATES))
    predicates = map(build_predicate, batched(sorted_partitions, ranges_per_predicate))
    filtered = records.filter(
        reduce(or_, predicates, ~in_partitions(ranges) & keep_unlisted)
    )
    if ranges_per_predicate == 1:
        return filtered
    rows = [
        (*partition, offsets.start, offsets.stop)
        for partition, offsets in ranges.items()
    ]
    bounds = records.sparkSession.createDataFrame(rows, [*keys, "_start", "_stop"])
    in_bounds = (offset >= col("_start")) & (offset < col("_stop"))
    joined = join_lookup(filtered, bounds, keys, "left")
    return joined.filter(coalesce(in_bounds, lit(keep_unlisted))).select(
        records.columns
    )
