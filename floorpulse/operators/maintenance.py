"""Maintenance analytics: due status, before/after comparison, wear trends and survival curves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    ifnull,
    lit,
    product,
    regr_slope,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from floorpulse.functions.epochs import DAY, HOUR, slot
from floorpulse.functions.readings import in_range, present
from floorpulse.operators.sequences import (
    with_running_aggregates,
    with_trailing_aggregates,
)
from floorpulse.schema import NEEDS_MAINTENANCE, NORMAL_RANGES
from floorpulse.sources.storage import checkpointed

WEAR_LIMIT_MM = NORMAL_RANGES["bearing_wear_mm"][1]

_FLAT_WEAR_PER_DAY = 1e-6
_AGES_PER_BLOCK = 1024


def maintenance_due_status(
    readings: DataFrame, as_of: int, due_soon_seconds: int = 2 * DAY
) -> DataFrame:
    """Return each machine's due status from its latest reading up to ``as_of`` (epoch seconds)."""
    report = struct(
        "timestamp", "maintenance_due_date", "last_maintenance_date", "location"
    )
    seconds_to_due = col("report.maintenance_due_date").cast("long") - as_of
    state = when(seconds_to_due < 0, "overdue").when(
        seconds_to_due <= due_soon_seconds, "due_soon"
    )
    return (
        readings.filter(present("machine_id", "maintenance_due_date"))
        .filter(col("timestamp") <= as_of)
        .groupBy("machine_id")
        .agg(F.max(report).alias("report"))
        .select(
            "machine_id",
            "report.location",
            timestamp_seconds("report.timestamp").alias("reported_at"),
            timestamp_seconds("report.last_maintenance_date").alias(
                "last_maintenance_at"
            ),
            timestamp_seconds("report.maintenance_due_date").alias("due_at"),
            seconds_to_due.alias("seconds_to_due"),
            state.otherwise("scheduled").alias("state"),
        )
    )


def compare_before_after_service(
    readings: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """Return mean vibration and bearing wear in the windows before and after each service.

    Avoids joining readings to services, since a faulty machine can report very many services.
    Instead, probe rows look up the trailing sums at each service time and one window later.
    """
    aggregates = {
        "readings": count("*"),
        "vibration": F.sum("vibration"),
        "wear": F.sum("bearing_wear_mm"),
    }
    per_second_totals = (
        readings.filter(present("machine_id", "timestamp"))
        .filter(in_range("vibration", "bearing_wear_mm"))
        .groupBy("machine_id", col("timestamp").cast("long").alias("second"))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    period_offsets = {"before": 0, "after": window_seconds}
    probe_rows = (
        readings.filter(present("machine_id", "last_maintenance_date"))
        .select(
            "machine_id", col("last_maintenance_date").cast("long").alias("service")
        )
        .distinct()
        .withColumn("shift", explode(lit(list(period_offsets.values()))))
        .withColumn("second", col("service") + col("shift"))
    )
    timeline = per_second_totals.unionByName(probe_rows, allowMissingColumns=True)

    def get_total(name: str, period: str) -> Column:
        return F.max(
            when(col("shift") == period_offsets[period], col(f"trailing_{name}"))
        )

    return (
        with_trailing_aggregates(
            timeline, ["machine_id"], "second", window_seconds, list(aggregates)
        )
        .filter(present("service"))
        .groupBy("machine_id", timestamp_seconds("service").alias("serviced_at"))
        .agg(
            *[
                get_total("readings", period).alias(f"{period}_count")
                for period in period_offsets
            ],
            *[
                try_divide(
                    get_total(name, period), get_total("readings", period)
                ).alias(f"{name}_{period}")
                for name in ("vibration", "wear")
                for period in period_offsets
            ],
        )
    )


def wear_trends(
    readings: DataFrame, min_readings: int = 10, min_span_seconds: int = HOUR
) -> DataFrame:
    """Fit a least-squares wear trend per service cycle and estimate hours to the wear limit."""
    wear = col("bearing_wear_mm")
    age_days = _seconds_since_service() / DAY
    slope = when(F.min(wear) == F.max(wear), 0.0).otherwise(regr_slope(wear, age_days))
    rate = col("wear_per_day")
    headroom = greatest(WEAR_LIMIT_MM - col("fitted_wear"), lit(0.0))
    return (
        readings.filter(
            present("machine_id") & (age_days >= 0) & in_range("bearing_wear_mm")
        )
        .groupBy(
            "machine_id",
            timestamp_seconds("last_maintenance_date").alias("serviced_at"),
        )
        .agg(
            count("*").alias("reading_count"),
            timestamp_seconds(F.max("timestamp")).alias("last_seen_at"),
            slope.alias("wear_per_day"),
            (avg(wear) + slope * (F.max(age_days) - avg(age_days))).alias(
                "fitted_wear"
            ),
            (F.max("timestamp").cast("long") - F.min("timestamp")).alias("span"),
        )
        .filter(
            (col("reading_count") >= min_readings) & (col("span") >= min_span_seconds)
        )
        .withColumn(
            "hours_left",
            when(rate > _FLAT_WEAR_PER_DAY, headroom / rate * (DAY / HOUR)),
        )
        .drop("span")
    )


def survival_curve(readings: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of hours from a service until maintenance is next needed.

    A cycle with no ``NEEDS_MAINTENANCE`` status yet is right-censored at its last reading.
    """
    age_hours = slot(_seconds_since_service(), HOUR)
    has_failed = present("failed_at")
    counts_by_age = checkpointed(
        readings.filter(
            present("machine_id")
            & (col("last_maintenance_date") > 0)
            & (age_hours >= 0)
        )
        .groupBy("machine_id", "last_maintenance_date")
        .agg(
            F.min(when(col("status") == NEEDS_MAINTENANCE, age_hours)).alias(
                "failed_at"
            ),
            F.max(age_hours).alias("last_seen"),
        )
        .groupBy(coalesce("failed_at", "last_seen").alias("age_hours"))
        .agg(count("*").alias("cycles"), count_if(has_failed).alias("failures"))
    )
    at_risk = col("cycles_total") - zeroifnull("cycles_before")
    risk_table = with_running_aggregates(
        counts_by_age, [], "age_hours", [_AGES_PER_BLOCK], cycles=F.sum
    ).select(
        "age_hours",
        at_risk.alias("at_risk"),
        "failures",
        (col("cycles") - col("failures")).alias("censored"),
        (1 - col("failures") / at_risk).alias("lasting"),
    )
    return with_running_aggregates(
        risk_table, [], "age_hours", [_AGES_PER_BLOCK], lasting=product
    ).select(
        *risk_table.drop("lasting").columns,
        (ifnull("lasting_before", lit(1.0)) * col("lasting")).alias("survival"),
    )


def _seconds_since_service() -> Column:
    return col("timestamp").cast("long") - col("last_maintenance_date")
