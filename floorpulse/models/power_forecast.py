"""Day-ahead forecast of hourly mean power per location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from floorpulse.functions.epochs import HOUR, slot
from floorpulse.functions.readings import in_range, present
from floorpulse.schema import NORMAL_RANGES
from floorpulse.sources.storage import checkpointed

_POWER = "power_consumption_kw"
_HOURS_PER_DAY = 24


def forecast_day(
    readings: DataFrame, start: int, min_hours: int = 12, fleet_weight: float = 4.0
) -> DataFrame:
    """Forecast the 24 hours from ``start``, alongside actuals and a constant baseline.

    Each forecast is the location's mean plus its average deviation for that hour of day. A short
    history gives a noisy estimate, so the deviation is shrunk towards the fleet average, which is
    weighted as ``fleet_weight`` extra days. Training uses only readings before ``start``, which
    must be an hour-aligned timestamp in epoch seconds.
    """
    if start % HOUR:
        raise ValueError("a forecast starts on a whole hour")
    profiles = checkpointed(_build_daily_profiles(readings, start, min_hours))
    fleet_deviation = try_divide(F.sum("departure"), F.sum("days"))
    fleet_by_hour_of_day = profiles.groupBy("hour").agg(fleet_deviation.alias("usual"))
    smoothed_deviation = try_divide(
        zeroifnull("departure") + fleet_weight * zeroifnull("usual"),
        zeroifnull("days") + fleet_weight,
    )
    low, high = map(lit, NORMAL_RANGES[_POWER])
    forecast = least(
        greatest(col("baseline_kw") + zeroifnull(smoothed_deviation), low), high
    )
    return (
        profiles.select("location", "baseline_kw")
        .distinct()
        .withColumn("hour", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
        .join(profiles.drop("baseline_kw"), ["location", "hour"], "left")
        .join(broadcast(fleet_by_hour_of_day), "hour", "left")
        .select(
            "location",
            timestamp_seconds(col("hour").cast("long") * HOUR + start).alias(
                "hour_start"
            ),
            forecast.alias("forecast_kw"),
            "actual_kw",
            "baseline_kw",
        )
    )


def _build_daily_profiles(readings: DataFrame, start: int, min_hours: int) -> DataFrame:
    """Sum the deviations from each location's mean power by ``hour`` of day (0 to 23)."""
    hours_ahead, kw = col("ahead"), col("kw")
    location_window = Window.partitionBy("location")
    return (
        readings.filter(present("location") & in_range(_POWER))
        .filter(col("timestamp") < start + _HOURS_PER_DAY * HOUR)
        .groupBy("location", (slot("timestamp", HOUR) - start // HOUR).alias("ahead"))
        .agg(avg(_POWER).alias("kw"))
        .groupBy(
            "location", pmod(hours_ahead, lit(_HOURS_PER_DAY)).cast("int").alias("hour")
        )
        .agg(
            count_if(hours_ahead < 0).alias("days"),
            F.sum(when(hours_ahead < 0, kw).otherwise(0.0)).alias("total"),
            F.max(when(hours_ahead >= 0, kw)).alias("actual_kw"),
        )
        .withColumn("known_hours", F.sum("days").over(location_window))
        .withColumn(
            "baseline_kw",
            try_divide(F.sum("total").over(location_window), "known_hours"),
        )
        .filter(col("known_hours") >= min_hours)
        .withColumn("departure", col("total") - col("days") * col("baseline_kw"))
    )
