"""Data quality checks on archived readings: duplicates, invalid or null values, stuck sensors."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    ifnull,
    inline,
    lit,
    map_entries,
    sha2,
    sort_array,
    struct,
    timestamp_seconds,
    to_json,
    transform_values,
    try_divide,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from floorpulse.functions.readings import finite, in_range, is_finite, present
from floorpulse.operators.sequences import to_machine_time_series, find_runs
from floorpulse.operators.skew import top_n_per_group
from floorpulse.schema import DEVICE_FIELDS, NORMAL_RANGES, READING_FIELDS, STATUSES


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first arrival of each message and add its ``copies`` and ``distinct_ids`` counts.

    The bridge assigns a new record id to each delivery, so the deduplication key is a SHA-256 of
    all device fields. Duplicates are counted on a narrow projection. Full rows are shuffled once,
    and each task emits only its first arrival of a message, regardless of the duplicate count.
    """
    keyed_df = readings.select(*READING_FIELDS, _message_digest().alias("message"))
    counts_df = keyed_df.groupBy("message").agg(
        count("*").alias("copies"), count_distinct("record_id").alias("distinct_ids")
    )
    arrival_order = [
        *map(asc_nulls_last, ("processing_timestamp", "record_id")),
        "source_topic",
    ]
    deduped_df = top_n_per_group(keyed_df, ["message"], arrival_order, 1, "turn")
    return deduped_df.join(counts_df, "message").select(
        *READING_FIELDS, "copies", "distinct_ids"
    )


def split_by_validity(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid readings, and the invalid ones with ``failed_fields`` and ``failure_count``.

    Machine, location and timestamp are required. Status and measures are nullable, but a non-null
    status must be a known one and a non-null measure must be within its normal range.
    """
    checks = {
        "machine_id": ifnull("machine_id", lit("")) != "",
        "location": ifnull("location", lit("")) != "",
        "timestamp": present("timestamp"),
        "status": ~present("status") | col("status").isin(*STATUSES),
    } | {field: ~present(field) | in_range(field) for field in NORMAL_RANGES}
    is_valid = reduce(and_, checks.values())
    failures = array_compact(
        array(*[when(~checks[field], field) for field in sorted(checks)])
    )
    invalid_df = readings.filter(~is_valid).withColumns(
        {
            "failed_fields": array_join(failures, ","),
            "failure_count": array_size(failures),
        }
    )
    return readings.filter(is_valid), invalid_df


def profile_measures(readings: DataFrame) -> DataFrame:
    """Profile each measure per location: null and non-finite counts, min, max and mean.

    The mean is reported both with nulls excluded and with nulls filled with zero.
    """

    def build_profile(field: str) -> Column:
        value = finite(field).cast("double")
        null_count = count("*") - count(field)
        total = zeroifnull(F.sum(value))
        return struct(
            lit(field).alias("field"),
            count("*").alias("row_count"),
            null_count.alias("null_count"),
            (count(field) - count(value)).alias("non_finite_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(total, count(value)).alias("mean_value"),
            try_divide(total, count(value) + null_count).alias("mean_with_zeros"),
        )

    profiles = array(*map(build_profile, NORMAL_RANGES)).alias("profiles")
    return (
        readings.groupBy("location")
        .agg(profiles)
        .select("location", inline("profiles"))
    )


def find_stuck_runs(
    readings: DataFrame,
    sensor: str = "temperature",
    max_gap: int = 300,
    min_points: int = 10,
) -> DataFrame:
    """Find runs in which a machine keeps reporting exactly the same finite value."""
    points_df = to_machine_time_series(readings, is_finite(sensor), **{sensor: sensor})
    return find_runs(points_df, sensor, max_gap, min_points).select(
        "machine_id",
        timestamp_seconds("first_second").alias("started_at"),
        timestamp_seconds("last_second").alias("ended_at"),
        sensor,
        "point_count",
    )


def _message_digest() -> Column:
    """Hash the canonicalized device fields: maps are sorted, and adding 0 turns -0.0 into 0.0."""

    def canonicalize(name: str) -> Column:
        if name == "gps_coordinates":
            return sort_array(
                map_entries(transform_values(name, lambda _, value: value + 0))
            )
        return (
            col(name) + 0 if isinstance(READING_FIELDS[name], DoubleType) else col(name)
        )

    canonical_json = to_json(
        struct(*[canonicalize(name).alias(name) for name in DEVICE_FIELDS])
    )
    # A non-nullable join key stops Spark from recomputing the hash to filter out nulls.
    return coalesce(unhex(sha2(canonical_json, 256)), lit(b""))
