"""Error analysis: code frequencies, failure intervals and pre-error sensor readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    ifnull,
    inline,
    lag,
    lit,
    row_number,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from floorpulse.functions.readings import has_error, null_if_out_of_range, present
from floorpulse.operators.sequences import (
    with_bounded_window_columns,
    with_trailing_aggregates,
)

INCIDENT_GAP_SECONDS = 600


def code_pareto(readings: DataFrame) -> DataFrame:
    """Rank error codes by frequency per location, with top description and cumulative share."""
    group_keys = ("location", "error_code")
    # Count each error by machine and by description separately, to avoid shuffling a copy of the
    # long description for every machine.
    facets = array(
        struct(lit(True).alias("is_machine"), col("machine_id").alias("facet")),
        struct(lit(False).alias("is_machine"), col("error_description").alias("facet")),
    )
    is_machine = col("is_machine")
    description_sort_key = when(
        ~is_machine & present("facet"), struct(-col("count"), "facet")
    )
    code_stats = (
        readings.filter(has_error())
        .select(*group_keys, inline(facets))
        .groupBy(*group_keys, is_machine, "facet")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(when(is_machine, col("count"))).alias("reading_count"),
            count_if(is_machine & present("facet")).alias("machine_count"),
            F.min(description_sort_key)["facet"].alias("top_description"),
        )
    )
    location_window = Window.partitionBy("location")
    rank_window = location_window.orderBy(desc("reading_count"), "error_code")
    share = F.sum("reading_count").over(rank_window) / F.sum("reading_count").over(
        location_window
    )
    return code_stats.withColumns(
        {"code_rank": row_number().over(rank_window), "cumulative_share": share}
    )


def failure_intervals(
    readings: DataFrame, max_gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Compute each machine's incident count, mean duration and mean time between incidents.

    An incident is a run of error timestamps at most ``max_gap_seconds`` apart. Those gaps sum to
    the total duration; the rest of the span from first to last error is time between incidents.
    """
    error_epoch, gap = col("second"), col("step")
    # A machine's error-free readings deduplicate to a single row with a null ``second``.
    error_seconds = (
        readings.filter(present("machine_id", "timestamp"))
        .select(
            "machine_id",
            when(has_error(), col("timestamp").cast("long")).alias("second"),
        )
        .distinct()
        .withColumns(
            {"is_error": present("second"), "position": zeroifnull(error_epoch)}
        )
    )
    error_gaps = with_bounded_window_columns(
        error_seconds,
        ["machine_id", "is_error"],
        "position",
        lambda window_spec: {"step": error_epoch - lag(error_epoch).over(window_spec)},
        before=max_gap_seconds,
    )
    is_same_incident = ifnull(gap <= max_gap_seconds, lit(False))
    incident_start = when(~is_same_incident, error_epoch)
    incident_count = count(incident_start)
    total_duration = F.sum(when(is_same_incident, gap).otherwise(0))
    total_time_between = F.max(error_epoch) - F.min(error_epoch) - total_duration
    return error_gaps.groupBy("machine_id").agg(
        incident_count.alias("incident_count"),
        try_divide(total_duration, incident_count).alias("mean_duration_seconds"),
        try_divide(total_time_between, incident_count - 1).alias(
            "mean_seconds_between"
        ),
        timestamp_seconds(F.max(incident_start)).alias("last_incident_at"),
    )


def find_error_onsets(
    readings: DataFrame, max_gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Find errors whose code the machine had not reported in the preceding ``max_gap_seconds``."""
    error_epoch = col("second")
    errors = (
        readings.filter(present("machine_id", "timestamp") & has_error())
        .select(
            "machine_id", "error_code", col("timestamp").cast("long").alias("second")
        )
        .distinct()
    )
    error_gaps = with_bounded_window_columns(
        errors,
        ["machine_id", "error_code"],
        "second",
        lambda window_spec: {"step": error_epoch - lag(error_epoch).over(window_spec)},
        before=max_gap_seconds,
    )
    return error_gaps.filter(~present("step") | (col("step") > max_gap_seconds)).drop(
        "step"
    )


def summarize_pre_error_readings(
    readings: DataFrame, lookback_seconds: int = 1800
) -> DataFrame:
    """Summarize a machine's sensor readings in the ``lookback_seconds`` before each error onset."""
    per_second_stats = (
        readings.filter(present("machine_id", "timestamp"))
        .groupBy("machine_id", col("timestamp").cast("long").alias("second"))
        .agg(
            count("*").alias("readings"),
            count(null_if_out_of_range("temperature")).alias("temperatures"),
            F.sum(null_if_out_of_range("temperature")).alias("temperature"),
            F.max(null_if_out_of_range("vibration")).alias("vibration"),
            F.max(null_if_out_of_range("power_consumption_kw")).alias("kw"),
        )
        .withColumn("power", when(present("kw"), struct("second", "kw")))
    )
    timeline = with_trailing_aggregates(
        per_second_stats.unionByName(
            find_error_onsets(readings), allowMissingColumns=True
        ),
        ["machine_id"],
        "second",
        lookback_seconds,
        sums=["readings", "temperatures", "temperature"],
        maxima=["vibration", "power"],
    )
    return timeline.filter(present("error_code")).select(
        "machine_id",
        timestamp_seconds("second").alias("onset_at"),
        "error_code",
        col("trailing_readings").alias("reading_count"),
        try_divide("trailing_temperature", "trailing_temperatures").alias(
            "avg_temperature"
        ),
        col("trailing_vibration").alias("max_vibration"),
        col("trailing_power.kw").alias("last_power"),
    )
