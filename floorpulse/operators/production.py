"""Production and defect metrics by shift, machine and operating condition."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    isnull,
    timestamp_seconds,
    try_divide,
    when,
)

from floorpulse.functions.epochs import HOUR, slot, utc_day
from floorpulse.functions.readings import in_range, null_if_out_of_range, present
from floorpulse.operators.skew import with_group_aggregates
from floorpulse.operators.usage import daily_utilization
from floorpulse.schema import ACTIVE, NORMAL_RANGES
from floorpulse.sources.storage import checkpointed

CONDITION_ATTRIBUTES = ("location", "operator_id", "status", "error_code", "worn")
RATED_UNITS = NORMAL_RANGES["production_count"][1]


def shift_report(
    readings: DataFrame,
    shift_seconds: int = 8 * HOUR,
    first_shift_offset: int = 6 * HOUR,
) -> DataFrame:
    """Aggregate output, defects and energy cost per shift, location and operator.

    Each row also includes the location's defect rate for that shift.
    """
    shift_index = slot(
        col("timestamp").cast("long") - first_shift_offset, shift_seconds
    )
    shift_start = timestamp_seconds(shift_index * shift_seconds + first_shift_offset)
    operator_totals_df = checkpointed(
        readings.filter(
            present("timestamp") & in_range("production_count", "defect_count")
        )
        .groupBy(shift_start.alias("shift_start"), "location", "operator_id")
        .agg(
            *_production_aggregates(),
            F.sum(null_if_out_of_range("energy_cost_estimate")).alias("energy_cost"),
        )
    )
    return with_group_aggregates(
        operator_totals_df,
        ["shift_start", "location"],
        location_units=(F.sum, "units"),
        location_defects=(F.sum, "defects"),
    ).select(
        *operator_totals_df.drop("energy_cost").columns,
        (col("defects") / col("units")).alias("defect_rate"),
        (col("location_defects") / col("location_units")).alias("location_defect_rate"),
        "energy_cost",
    )


def equipment_effectiveness(
    readings: DataFrame, rated_units: int = RATED_UNITS
) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) and its three factors per machine and day.

    * ``availability``: active time divided by time spent active or waiting for maintenance. Idle
      time counts as planned downtime.
    * ``performance``: mean units per active reading divided by ``rated_units``.
    * ``quality``: the fraction of units in active readings that have no defect.

    A factor is null when there is no time or unit count to compute it from. OEE is then null too,
    unless availability is zero.
    """
    production_df = (
        readings.filter(present("machine_id", "timestamp") & (col("status") == ACTIVE))
        .filter(in_range("production_count", "defect_count"))
        .groupBy("machine_id", utc_day("timestamp").alias("day"))
        .agg(*_production_aggregates())
    )
    active_seconds = col("active_seconds")
    units = col("units")
    availability = try_divide(
        active_seconds, active_seconds + col("maintenance_seconds")
    )
    performance = units / col("reading_count") / rated_units
    quality = 1 - col("defects") / units
    effectiveness = when(availability == 0, 0.0).otherwise(
        availability * performance * quality
    )
    return (
        daily_utilization(readings)
        .join(production_df, ["machine_id", "day"], "left")
        .select(
            "machine_id",
            "day",
            availability.alias("availability"),
            performance.alias("performance"),
            quality.alias("quality"),
            effectiveness.alias("effectiveness"),
        )
    )


def defect_conditions(
    readings: DataFrame,
    max_attributes: int = 3,
    min_readings: int = 30,
    min_lift: float = 1.5,
    wear_threshold_mm: float = 0.3,
) -> DataFrame:
    """Find attribute combinations whose defect rate is at least ``min_lift`` times the fleet's.

    A null attribute in the result is a wildcard. Readings are pre-aggregated by all five
    attributes, so only those totals are expanded into the coarser grouping sets.
    """
    preaggregated_df = checkpointed(
        readings.filter(in_range("production_count", "defect_count"))
        .withColumn(
            "worn", null_if_out_of_range("bearing_wear_mm") >= wear_threshold_mm
        )
        .groupBy(*CONDITION_ATTRIBUTES)
        .agg(*_production_aggregates())
    )
    fleet_rate = preaggregated_df.agg(F.sum("defects") / F.sum("units")).scalar()
    grouping_sets = [
        list(subset)
        for size in range(1, max_attributes + 1)
        for subset in combinations(CONDITION_ATTRIBUTES, size)
    ]
    totals = [F.sum(name).alias(name) for name in ("reading_count", "units", "defects")]
    null_count = sum(isnull(name).cast("int") for name in CONDITION_ATTRIBUTES)
    return (
        preaggregated_df.groupingSets(grouping_sets, *CONDITION_ATTRIBUTES)
        .agg(bit_count(grouping_id()).alias("left_open"), *totals)
        .filter(
            (null_count == col("left_open")) & (col("reading_count") >= min_readings)
        )
        .withColumn("lift", try_divide(col("defects") / col("units"), fleet_rate))
        .filter(col("lift") >= min_lift)
        .drop("left_open")
    )


def _production_aggregates() -> list[Column]:
    return [
        count("*").alias("reading_count"),
        F.sum("production_count").alias("units"),
        F.sum("defect_count").alias("defects"),
    ]
