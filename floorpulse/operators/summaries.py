"""Compact summaries of readings: mergeable sketches and stratified samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from floorpulse.functions.epochs import utc_day
from floorpulse.functions.readings import finite, present
from floorpulse.operators.skew import top_n_per_group
from floorpulse.schema import MAIN_SENSORS

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_DISTINCT_COUNT_COLUMNS = {
    "record_ids": "record_id",
    "machines": "machine_id",
    "operators": "operator_id",
}


def sensor_quantiles(
    readings: DataFrame, sensors: Sequence[str] = MAIN_SENSORS, sketch_size: int = 2048
) -> DataFrame:
    """Estimate percentiles of each sensor's finite values, per location and day and fleet-wide.

    The readings are scanned once into KLL sketches, which are merged for the fleet-wide result.
    At the default size the rank error is about 0.0014 at 99% confidence.
    """
    sketches_df = (
        readings.filter(present("timestamp"))
        .groupBy("location", utc_day("timestamp").alias("day"))
        .agg(
            *[
                kll_sketch_agg_double(finite(name), sketch_size).alias(name)
                for name in sensors
            ]
        )
        .unpivot(["location", "day"], list(sensors), "sensor", "sketch")
    )
    group_cols = ("location", "day", "sensor")
    scope = when(grouping("day") == 0, "location_day").otherwise("fleet")
    value_count = kll_sketch_get_n_double("sketch")
    return (
        sketches_df.groupingSets([group_cols, ["sensor"]], *group_cols)
        .agg(
            scope.alias("scope"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .filter(value_count > 0)
        .select(
            "scope",
            *group_cols,
            value_count.alias("value_count"),
            *[
                kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
                for name, rank in _QUANTILES.items()
            ],
        )
    )


def build_distinct_sketches(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of messages, machines and operators per location and day.

    At the default precision a sketch takes at most 16 KB and its standard error is 0.8%.
    """

    def build_sketch(field: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(present(field), xxhash64(field)), precision_bits)

    return (
        readings.filter(present("timestamp"))
        .groupBy("location", utc_day("timestamp").alias("day"))
        .agg(
            count("*").alias("row_count"),
            *[
                build_sketch(field).alias(name)
                for name, field in _DISTINCT_COUNT_COLUMNS.items()
            ],
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts from sketches by location and day, by each alone, and fleet-wide."""
    scope = get(
        lit(["location_day", "location", "day", "fleet"]), grouping_id().cast("int")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        sketches_df.cube("location", "day")
        .agg(scope.alias("scope"), F.sum("row_count").alias("row_count"), *estimates)
        .select("scope", *sketches_df.columns)
    )


def sample_per_machine(
    readings: DataFrame, sample_size: int = 30, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` messages per machine.

    ``weight`` is the inverse of the sampling probability. The messages with the lowest seeded
    hashes are selected, so the sample is deterministic for a given seed.
    """
    messages_df = (
        readings.filter(present("machine_id", "record_id"))
        .groupBy("machine_id", "record_id")
        .agg(timestamp_seconds(F.min("timestamp")).alias("event_time"))
    )
    sample_hash = xxhash64(lit(seed), "machine_id", "record_id")
    sample_df = top_n_per_group(
        messages_df, ["machine_id"], [sample_hash, "record_id"], sample_size, "draw"
    )
    # Counting via event_time requires the same columns as the sample, so both reuse one shuffle.
    message_count = count("event_time") + count_if(isnull("event_time"))
    totals_df = messages_df.groupBy("machine_id").agg(
        message_count.alias("machine_messages")
    )
    total = col("machine_messages")
    return sample_df.join(totals_df, "machine_id").select(
        *messages_df.columns,
        total,
        (total / least(total, lit(sample_size))).alias("weight"),
    )
