"""Sensor time series operations: resampling, smoothing, downsampling and pattern matching."""

import math
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from floorpulse.functions.epochs import HOUR, MINUTE, slot
from floorpulse.functions.evaluation import with_pushdown_barrier
from floorpulse.functions.readings import in_range, is_finite, present
from floorpulse.operators.sequences import (
    to_machine_time_series,
    with_decayed_sums,
    with_bounded_window_columns,
)

_SLOTS_PER_BLOCK = 4096


def resample(
    readings: DataFrame,
    sensor: str = "temperature",
    step: int = MINUTE,
    max_gap: int = 600,
) -> DataFrame:
    """Resample a sensor to a regular grid, linearly interpolating gaps up to ``max_gap`` seconds."""
    second = col("second")
    value = col("value")
    grid_second = col("tick") * step
    points_df = with_bounded_window_columns(
        to_machine_time_series(readings, in_range(sensor), value=sensor),
        ["machine_id"],
        "second",
        lambda window: {
            "gap": lead(second).over(window) - second,
            "rise": lead(value).over(window) - value,
        },
        after=max_gap,
    )
    covered_until = when(col("gap") <= max_gap, second + col("gap") - 1).otherwise(
        second
    )
    first_tick = ceil(second / step)
    last_tick = slot(covered_until, step)
    interpolated_value = value + col("rise") * (grid_second - second) / col("gap")
    return (
        points_df.filter(first_tick <= last_tick)
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .select(
            "machine_id",
            timestamp_seconds(grid_second).alias("grid_time"),
            when(grid_second == second, value)
            .otherwise(interpolated_value)
            .alias(sensor),
            (grid_second != second).alias("interpolated"),
        )
    )


def exponential_moving_average(
    readings: DataFrame, sensor: str = "vibration", half_life: int = 600
) -> DataFrame:
    """Compute an exponential moving average over irregularly spaced readings.

    Weights halve every ``half_life`` seconds. Each point starts with weight ``1 - decay``, where
    ``decay`` is the decay factor since the previous point; a machine's first point has weight 1.
    The average is the decayed sum of these weighted values.
    """

    def build_terms(window: WindowSpec) -> dict[str, Column]:
        decay = F.pow(0.5, (col("second") - lag("second").over(window)) / half_life)
        return {"smoothed": (1 - zeroifnull(decay)) * col(sensor)}

    points_df = to_machine_time_series(readings, in_range(sensor), **{sensor: sensor})
    return with_decayed_sums(
        points_df, ["machine_id"], "second", half_life, build_terms
    ).select(
        "machine_id",
        timestamp_seconds("second").alias("event_time"),
        sensor,
        "smoothed",
    )


def downsample_m4(
    readings: DataFrame, sensor: str = "vibration", period: int = HOUR
) -> DataFrame:
    """Keep each period's first, last, min and max point (M4), which preserves the line chart."""
    second, value = col("second"), col(sensor)
    point = struct(second, value)
    m4_aggs = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_min": min_by(point, struct(value, second)),
        "is_max": max_by(point, struct(value, -second)),
    }
    return (
        to_machine_time_series(readings, is_finite(sensor), **{sensor: sensor})
        .groupBy("machine_id", slot(second, period))
        .agg(*[agg_expr.alias(name) for name, agg_expr in m4_aggs.items()])
        .select("machine_id", *m4_aggs, inline(array_distinct(array(*m4_aggs))))
        .select(
            "machine_id",
            timestamp_seconds(second).alias("event_time"),
            value,
            *[(col(name)["second"] == second).alias(name) for name in m4_aggs],
        )
    )


def find_pattern(
    readings: DataFrame,
    signature: Sequence[float],
    sensor: str = "vibration",
    slot_seconds: int = 120,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Find subsequences of consecutive time slots whose maxima correlate with ``signature``.

    Similarity is the Pearson correlation coefficient, so it is invariant to offset and scale.
    """
    if len(set(signature)) < 2:
        raise ValueError("a signature needs at least two different values")
    centered_signature = [value - fmean(signature) for value in signature]
    value_cols = [f"value_{index}" for index in range(len(centered_signature))]
    slots_df = (
        readings.filter(present("machine_id", "timestamp") & in_range(sensor))
        .groupBy("machine_id", slot("timestamp", slot_seconds).alias("slot"))
        .agg(F.max(sensor).alias("value"))
    )
    lookahead = len(centered_signature) - 1

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        values = {
            name: lead("value", index).over(window)
            for index, name in enumerate(value_cols)
        }
        return values | {
            "unbroken": lead("slot", lookahead).over(window) == col("slot") + lookahead
        }

    subsequences_df = with_bounded_window_columns(
        slots_df,
        ["machine_id"],
        "slot",
        build_lead_columns,
        after=lookahead,
        width=_SLOTS_PER_BLOCK,
    )
    centered_values = [col(name) - col("level") for name in value_cols]
    dot_product = sum(
        value * weight for value, weight in zip(centered_values, centered_signature)
    )
    norm = sqrt(sum(value * value for value in centered_values))
    return (
        subsequences_df.filter(
            col("unbroken") & (least(*value_cols) < greatest(*value_cols))
        )
        .withColumn(
            "level", with_pushdown_barrier(sum(map(col, value_cols)) / len(value_cols))
        )
        .select(
            "machine_id",
            timestamp_seconds(col("slot") * slot_seconds).alias("started_at"),
            try_divide(dot_product, norm * math.hypot(*centered_signature)).alias(
                "similarity"
            ),
            greatest(*value_cols).alias(f"peak_{sensor}"),
        )
        .filter(col("similarity") >= min_similarity)
    )
