"""Outlier detection: rankings, rolling z-scores, peer comparison, sensor correlation and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    covar_pop,
    desc,
    get,
    greatest,
    ifnull,
    lit,
    max_by,
    posexplode,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from floorpulse.functions.epochs import utc_day
from floorpulse.functions.readings import (
    in_range,
    null_if_out_of_range,
    present,
    unpivot_values,
)
from floorpulse.operators.sequences import (
    exact_percentiles,
    to_machine_time_series,
    with_running_aggregates,
    with_trailing_aggregates,
)
from floorpulse.operators.skew import join_lookup, top_n_per_group
from floorpulse.schema import ACTIVE, CONDITION_SENSORS, MAIN_SENSORS, NORMAL_RANGES
from floorpulse.sources.storage import checkpointed

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_DEVIATION = 1.4826
# Distinct sensor values are sorted in blocks of this width.
_VALUE_BLOCK_WIDTH = 0.1


def hottest_machines(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` machines by maximum in-range temperature, per location and day."""
    peak_order = struct("temperature", -col("timestamp").cast("long"))
    daily_stats = (
        readings.filter(
            present("machine_id", "location", "timestamp") & in_range("temperature")
        )
        .groupBy("location", utc_day("timestamp").alias("day"), "machine_id")
        .agg(
            F.max("temperature").alias("max_temperature"),
            timestamp_seconds(max_by("timestamp", peak_order)).alias("peak_at"),
            avg("temperature").alias("avg_temperature"),
            F.count("*").alias("reading_count"),
        )
    )
    group_keys = ("location", "day")
    sort_order = [desc("max_temperature"), "machine_id"]
    ranked = top_n_per_group(daily_stats, group_keys, sort_order, top_n, "heat_rank")
    return ranked.select(
        *group_keys, "heat_rank", *daily_stats.drop(*group_keys).columns
    )


def rolling_anomalies(
    readings: DataFrame,
    sensor: str = "temperature",
    baseline_seconds: int = 1800,
    min_points: int = 10,
    min_stddev: float = 0.1,
    threshold: float = 3.0,
) -> DataFrame:
    """Return points more than ``threshold`` standard deviations from the machine's rolling mean."""
    # Centre values on the range midpoint to minimize precision loss in the sums of squares.
    midpoint = sum(NORMAL_RANGES[sensor]) / 2
    centred = col(sensor) - midpoint
    terms = {"points": lit(1), "offsets": centred, "squares": centred * centred}
    points = to_machine_time_series(
        readings, in_range(sensor), **{sensor: sensor}
    ).withColumns(terms)
    count, total, sum_squares = (col(f"trailing_{name}") for name in terms)
    mean = try_divide(total, count)
    stddev = sqrt(try_divide(greatest(sum_squares - total * mean, lit(0.0)), count - 1))
    z_score = try_divide(centred - mean, stddev)
    return (
        with_trailing_aggregates(
            points, ["machine_id"], "second", baseline_seconds, list(terms)
        )
        .filter(
            (count >= min_points)
            & (stddev >= min_stddev)
            & (F.abs(z_score) > threshold)
        )
        .select(
            "machine_id",
            timestamp_seconds("second").alias("event_time"),
            sensor,
            count.alias("baseline_count"),
            (mean + midpoint).alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
            z_score.alias("z_score"),
        )
    )


def peer_outliers(
    readings: DataFrame,
    sensor: str = "vibration",
    min_machines: int = 3,
    threshold: float = 3.5,
) -> DataFrame:
    """Compute the modified z-score of each active machine's daily median within its location.

    All medians are exact and use the lower middle value for even counts.
    """
    peer_keys = ["location", "day"]
    active_readings = (
        readings.filter(
            present("machine_id", "location", "timestamp") & in_range(sensor)
        )
        .filter(col("status") == ACTIVE)
        .withColumn("day", utc_day("timestamp"))
    )
    machine_medians = checkpointed(
        _exact_medians(
            active_readings, [*peer_keys, "machine_id"], sensor, "machine_median"
        ).drop("values")
    )
    peer_medians = _exact_medians(
        machine_medians, peer_keys, "machine_median", "peer_median"
    ).drop("values")
    difference = col("machine_median") - col("peer_median")
    deviations = join_lookup(machine_medians, peer_medians, peer_keys).withColumn(
        "distance", F.abs(difference)
    )
    peer_mads = _exact_medians(deviations, peer_keys, "distance", "peer_spread")
    score = when(
        col("values") >= min_machines,
        try_divide(difference, _MAD_TO_DEVIATION * col("peer_spread")),
    )
    return (
        join_lookup(deviations, peer_mads, peer_keys)
        .withColumns(
            {"score": score, "is_outlier": ifnull(F.abs(score) > threshold, lit(False))}
        )
        .drop("distance", "values")
    )


def sensor_correlations(
    readings: DataFrame, sensors: Sequence[str] = CONDITION_SENSORS, min_pairs: int = 30
) -> DataFrame:
    """Compute the Pearson correlation per machine and sensor pair, where both values are in range.

    The result is null with fewer than ``min_pairs`` such readings or if either sensor is constant.
    """
    pairs = list(combinations(sorted(sensors), 2))
    pair_values = array(*[_plausible_pair(*pair) for pair in pairs])
    a, b = col("values.a"), col("values.b")
    is_defined = (
        (F.count(a) >= min_pairs) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    )
    correlation = try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))
    sensor_a_names, sensor_b_names = (lit(list(names)) for names in zip(*pairs))
    return (
        readings.filter(present("machine_id"))
        .select("machine_id", posexplode(pair_values).alias("pair", "values"))
        .groupBy("machine_id", "pair")
        .agg(
            F.count(a).alias("pair_count"),
            when(is_defined, correlation).alias("correlation"),
        )
        .select(
            "machine_id",
            get(sensor_a_names, "pair").alias("sensor_a"),
            get(sensor_b_names, "pair").alias("sensor_b"),
            "pair_count",
            "correlation",
        )
    )


def distribution_drift(
    readings: DataFrame, split_time: int, sensors: Sequence[str] = MAIN_SENSORS
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic per machine and sensor.

    Compares values before ``split_time`` with values at or after it.
    """
    keys = ("machine_id", "sensor")
    is_later = col("is_later")
    values = {sensor: null_if_out_of_range(sensor).cast("double") for sensor in sensors}
    histogram = (
        readings.filter(present("machine_id", "timestamp"))
        .select(
            "machine_id",
            (col("timestamp") >= split_time).alias("is_later"),
            unpivot_values(values).alias("sensor", "value"),
        )
        .filter(present("value"))
        .groupBy(*keys, "value")
        .agg(count_if(~is_later).alias("earlier"), count_if(is_later).alias("later"))
    )
    earlier_cdf, later_cdf = (
        try_divide(zeroifnull(f"{period}_before") + col(period), f"{period}_total")
        for period in ("earlier", "later")
    )
    return (
        with_running_aggregates(
            histogram, keys, "value", [_VALUE_BLOCK_WIDTH], earlier=F.sum, later=F.sum
        )
        .groupBy(*keys)
        .agg(
            F.sum("earlier").alias("earlier_count"),
            F.sum("later").alias("later_count"),
            F.max(F.abs(earlier_cdf - later_cdf)).alias("drift"),
        )
        .filter(present("drift"))
    )


def _plausible_pair(a: str, b: str) -> Column:
    return when(in_range(a, b), struct(a, b).cast("struct<a:double,b:double>"))


def _exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    histogram = df.groupBy(*keys, value_col).count()
    value_count = F.sum("count").alias("values")
    return exact_percentiles(
        histogram,
        keys,
        value_col,
        [_VALUE_BLOCK_WIDTH],
        {output_col: 50},
        [value_count],
    )
