"""Machine utilization, runtime and energy consumption metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from floorpulse.functions.epochs import DAY, HOUR, slot, floor_to_interval, utc_day
from floorpulse.functions.readings import in_range, present
from floorpulse.operators.sequences import (
    to_machine_time_series,
    find_runs,
    with_bounded_window_columns,
)
from floorpulse.schema import ACTIVE, IDLE, NEEDS_MAINTENANCE, STATUSES

HOLD_SECONDS = 300

_PEAK_TOLERANCE_KW = 1e-6


def status_episodes(readings: DataFrame, max_gap: int = HOLD_SECONDS) -> DataFrame:
    """Return each continuous run of one status, with the next status if within ``max_gap``."""
    points_df = to_machine_time_series(readings, present("status"), status="status")
    is_within_gap = col("following.second") - col("last_second") <= max_gap
    return find_runs(points_df, "status", max_gap).select(
        "machine_id",
        timestamp_seconds("first_second").alias("started_at"),
        timestamp_seconds("last_second").alias("last_seen_at"),
        "status",
        "point_count",
        when(is_within_gap, col("following.value")).alias("next_status"),
    )


def forward_fill_durations(
    points_df: DataFrame, hold_seconds: int = HOLD_SECONDS
) -> DataFrame:
    """Add each point's forward-fill duration in ``seconds``, split by UTC ``day``.

    Values are carried forward until the machine's next point, for at most ``hold_seconds``. An
    interval that crosses midnight produces one row per day.
    """
    start = col("second")
    end = col("until")
    day = col("day_number")
    intervals_df = with_bounded_window_columns(
        points_df,
        ["machine_id"],
        "second",
        lambda window: {"until": least(lead(start).over(window), start + hold_seconds)},
        after=hold_seconds,
    )
    days = sequence(slot(start, DAY), slot(end - 1, DAY))
    return intervals_df.withColumn("day_number", explode(days)).select(
        *points_df.columns,
        utc_day(day * DAY).alias("day"),
        (least(end, (day + 1) * DAY) - greatest(start, day * DAY)).alias("seconds"),
    )


def daily_utilization(
    readings: DataFrame, hold_seconds: int = HOLD_SECONDS
) -> DataFrame:
    """Compute seconds in each status and the fraction of time active, per machine and day."""
    status = col("status")
    status_conditions = {
        "active_seconds": status == ACTIVE,
        "idle_seconds": status == IDLE,
        "maintenance_seconds": status == NEEDS_MAINTENANCE,
        "other_seconds": ~status.isin(*STATUSES),
    }
    seconds_by_status = {
        name: F.sum(when(condition, col("seconds")).otherwise(0))
        for name, condition in status_conditions.items()
    }
    return (
        forward_fill_durations(
            to_machine_time_series(readings, present("status"), status=status),
            hold_seconds,
        )
        .groupBy("machine_id", "day")
        .agg(
            *[total.alias(name) for name, total in seconds_by_status.items()],
            (seconds_by_status["active_seconds"] / F.sum("seconds")).alias(
                "utilization"
            ),
        )
    )


def daily_energy(readings: DataFrame, hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """Integrate irregularly spaced power readings into kWh per location and day."""
    power_draw = struct(col("power_consumption_kw").alias("kw"), "location")
    points_df = to_machine_time_series(
        readings, in_range("power_consumption_kw"), draw=power_draw
    )
    return (
        forward_fill_durations(points_df, hold_seconds)
        .groupBy(col("draw.location").alias("location"), "day")
        .agg(
            (F.sum(col("draw.kw") * col("seconds")) / HOUR).alias("energy_kwh"),
            F.sum("seconds").alias("machine_seconds"),
            count_distinct("machine_id").alias("machine_count"),
        )
    )


def unproductive_energy(
    readings: DataFrame, hold_seconds: int = HOLD_SECONDS
) -> DataFrame:
    """Compute kWh per machine and day, and how much was used while idle or awaiting maintenance."""
    power_draw = struct(col("power_consumption_kw").alias("kw"), "status")
    points_df = to_machine_time_series(
        readings, in_range("power_consumption_kw"), draw=power_draw
    )
    kwh = col("draw.kw") * col("seconds") / HOUR
    idle_kwh, maintenance_kwh = (
        F.sum(when(col("draw.status") == status, kwh).otherwise(0.0))
        for status in (IDLE, NEEDS_MAINTENANCE)
    )
    return (
        forward_fill_durations(points_df, hold_seconds)
        .groupBy("machine_id", "day")
        .agg(
            F.sum(kwh).alias("energy_kwh"),
            idle_kwh.alias("idle_kwh"),
            maintenance_kwh.alias("maintenance_kwh"),
            ((idle_kwh + maintenance_kwh) / F.sum(kwh)).alias("unproductive_share"),
        )
    )


def peak_demand(readings: DataFrame, window_seconds: int = 900) -> DataFrame:
    """Find each location's daily peak demand: the sum of its machines' mean power in a window."""
    group_cols = ("location", "day", "window_start")
    demand_df = (
        readings.filter(present("machine_id", "location", "timestamp"))
        .filter(in_range("power_consumption_kw"))
        .withColumn("day", utc_day("timestamp"))
        .withColumn("window_start", floor_to_interval("timestamp", window_seconds))
        .groupBy(*group_cols, "machine_id")
        .agg(avg("power_consumption_kw").alias("kw"))
        .groupBy(*group_cols)
        .agg(F.sum("kw").alias("kw"), count("*").alias("machines"))
    )
    peak_kw = F.max("kw").over(Window.partitionBy("location", "day"))
    peak_start = when(peak_kw - col("kw") <= _PEAK_TOLERANCE_KW, col("window_start"))
    return (
        demand_df.withColumn("peak_start", peak_start)
        .groupBy("location", "day")
        .agg(
            F.min("peak_start").alias("peak_start"),
            F.max("kw").alias("peak_kw"),
            min_by("machines", "peak_start").alias("machines_at_peak"),
            count("*").alias("window_count"),
            avg("kw").alias("mean_kw"),
        )
    )


def daily_runtime(readings: DataFrame) -> DataFrame:
    """Compute runtime hours per machine and day from a cumulative counter.

    A decrease is treated as a counter reset. Deltas within a day are summed in that day's
    partition. The delta across midnight is then added from the daily aggregates.
    """
    points_df = to_machine_time_series(
        readings, in_range("runtime_hours"), hours="runtime_hours"
    )
    day_window = Window.partitionBy("machine_id", "day").orderBy("second")
    daily_df = (
        points_df.withColumn("day", utc_day("second"))
        .withColumn("step", col("hours") - lag("hours").over(day_window))
        .groupBy("machine_id", "day")
        .agg(
            F.sum(greatest("step", lit(0))).alias("rises"),
            count_if(col("step") < 0).alias("falls"),
            min_by("hours", "second").alias("opening_hours"),
            max_by("hours", "second").alias("closing_hours"),
        )
    )
    previous_closing_hours = lag("closing_hours").over(
        Window.partitionBy("machine_id").orderBy("day")
    )
    overnight_delta = zeroifnull(col("opening_hours") - previous_closing_hours)
    return daily_df.select(
        "machine_id",
        "day",
        (col("rises") + greatest(overnight_delta, lit(0))).alias("hours_run"),
        (col("falls") + (overnight_delta < 0).cast("int")).alias("reset_count"),
        "closing_hours",
    )
