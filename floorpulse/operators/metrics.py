"""Windowed metrics per machine and location, and their rollups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping,
    unix_seconds,
    when,
    zeroifnull,
)

from floorpulse.functions.epochs import DAY, HOUR, floor_to_interval
from floorpulse.functions.readings import finite, present
from floorpulse.operators.decode import with_event_time
from floorpulse.schema import WINDOW_SECONDS

METRIC_KEYS = ("machine_id", "location")
METRIC_MEASURES = ("temperature", "vibration", "power_consumption_kw", "defect_count")
METRIC_FIELDS = (*METRIC_KEYS, "timestamp", *METRIC_MEASURES)

# Metrics table columns as (output name, aggregate function, source field).
_METRICS = (
    ("avg_temperature", avg, "temperature"),
    ("max_temperature", F.max, "temperature"),
    ("avg_vibration", avg, "vibration"),
    ("max_vibration", F.max, "vibration"),
    ("avg_power", avg, "power_consumption_kw"),
    ("total_defects", F.sum, "defect_count"),
)
_VALUE_COUNTS = {
    "temperature_count": "temperature",
    "vibration_count": "vibration",
    "power_count": "power_consumption_kw",
}


def window_metrics(
    readings: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    keys: Sequence[str] = METRIC_KEYS,
    skip_missing: bool = False,
) -> DataFrame:
    """Compute means, maxima, defect totals and reading counts per epoch-aligned window and key.

    Readings without a timestamp are dropped, and null keys form their own groups. Missing measures
    count as zero, which biases the means down. ``skip_missing`` instead excludes null, NaN and
    infinite values and adds the number of values used for each mean.
    """
    timestamped = with_event_time(readings.filter(present("timestamp")))
    return summarize_windows(
        timestamped, tumbling_window(window_seconds), keys, skip_missing
    )


def tumbling_window(window_seconds: int) -> Column:
    """Return the epoch-aligned window containing ``event_time``: start inclusive, end exclusive."""
    return F.window("event_time", f"{window_seconds} seconds")


def summarize_windows(
    readings: DataFrame,
    window: Column | str,
    keys: Sequence[str] = METRIC_KEYS,
    skip_missing: bool = False,
) -> DataFrame:
    """Apply the :func:`window_metrics` aggregation over any grouping column named ``window``."""
    clean_value: Callable[[str], Column] = finite if skip_missing else zeroifnull
    aggregates = [
        agg_func(clean_value(field)).alias(name) for name, agg_func, field in _METRICS
    ]
    aggregates.append(count("*").alias("record_count"))
    if skip_missing:
        aggregates += [
            count(finite(field)).alias(name) for name, field in _VALUE_COUNTS.items()
        ]
    return flatten_window(readings.groupBy(window, *keys).agg(*aggregates))


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    bounds = [
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return df.select(*bounds, *[name for name in df.columns if name != "window"])


def metric_merge_aggregates() -> list[Column]:
    """Return expressions that merge metric rows as if their readings were aggregated together."""
    weight = col("record_count")

    def weighted_mean(name: str) -> Column:
        # Single-row groups keep their original mean to avoid floating-point rounding error.
        merged_mean = F.sum(col(name) * weight) / F.sum(weight)
        return when(count("*") == 1, F.max(name)).otherwise(merged_mean)

    aggregates = [
        (weighted_mean if agg_func is avg else agg_func)(name).alias(name)
        for name, agg_func, _ in _METRICS
    ]
    return [*aggregates, F.sum(weight).alias("record_count")]


def roll_up(metrics: DataFrame) -> DataFrame:
    """Roll up metrics by hour and day for each machine, each location and the fleet.

    Windows are pre-aggregated by hour, so only hourly rows are expanded into the six grouping sets.
    """
    start = unix_seconds("window_start")
    hourly = metrics.groupBy(
        floor_to_interval(start, HOUR).alias("hour"),
        floor_to_interval(start, DAY).alias("day"),
        *METRIC_KEYS,
    ).agg(*metric_merge_aggregates())
    scopes = (METRIC_KEYS, ("location",), ())
    grouping_sets = [[grain, *scope] for grain in ("hour", "day") for scope in scopes]
    grain = when(grouping("hour") == 0, "hour").otherwise("day")
    scope = (
        when(grouping("machine_id") == 0, "machine")
        .when(grouping("location") == 0, "location")
        .otherwise("fleet")
    )
    return (
        hourly.groupingSets(grouping_sets, "hour", "day", *METRIC_KEYS)
        .agg(grain.alias("grain"), scope.alias("scope"), *metric_merge_aggregates())
        .select(
            "grain",
            "scope",
            coalesce("hour", "day").alias("period_start"),
            *hourly.drop("hour", "day").columns,
        )
    )
