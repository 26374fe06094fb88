"""Ingest delays and clock skew between machines and the bridge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from floorpulse.functions.epochs import DAY, HOUR, MINUTE, floor_to_interval
from floorpulse.functions.readings import present
from floorpulse.operators.sequences import exact_percentiles
from floorpulse.schema import LATENESS_SECONDS

# Distinct delays are sorted in blocks of this many seconds.
_DELAY_BLOCK_SIZES = (2**16,)
# A delay this large cannot be network latency, so it indicates a clock reset.
_CLOCK_RESET_THRESHOLD_SECONDS = 365 * DAY


def compute_ingest_delays(
    readings: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute exact percentiles of the seconds from event time to bridge arrival, per machine.

    Long delays indicate network latency or a clock that is behind. Negative delays indicate a
    clock that is ahead.
    """
    delay, count = col("delay"), col("count")
    percentiles = {
        "min_delay": 0,
        "p50_delay": 50,
        "p95_delay": 95,
        "p99_delay": 99,
        "max_delay": 100,
    }
    counts = [
        F.sum(count).alias("reading_count"),
        F.sum(when(delay > lateness_seconds, count).otherwise(0)).alias("late_count"),
        F.sum(when(delay < 0, count).otherwise(0)).alias("ahead_count"),
    ]
    histogram = _with_delay(readings).groupBy("machine_id", delay).count()
    summary = exact_percentiles(
        histogram, ["machine_id"], "delay", _DELAY_BLOCK_SIZES, percentiles, counts
    )
    return summary.select(
        "machine_id", "reading_count", *percentiles, "late_count", "ahead_count"
    )


def estimate_clock_offsets(
    readings: DataFrame, tolerance_seconds: int = MINUTE
) -> DataFrame:
    """Estimate how far each machine's clock is ahead of the bridge's, per arrival hour.

    The offset uses the median delay, which is robust to a few late readings. ``clock_state`` is
    ``in_step``, ``ahead``, ``behind`` or ``reset``. High latency that lasts a whole hour is
    indistinguishable from a clock that is behind.
    """
    keys = ("machine_id", "hour_start")
    histogram = (
        _with_delay(readings)
        .withColumn("hour_start", floor_to_interval("processing_timestamp", HOUR))
        .groupBy(*keys, "delay")
        .count()
    )
    reading_count = F.sum("count").alias("reading_count")
    hourly_medians = exact_percentiles(
        histogram, keys, "delay", _DELAY_BLOCK_SIZES, {"median": 50}, [reading_count]
    )
    offset = -col("median")
    state = (
        when(offset < -_CLOCK_RESET_THRESHOLD_SECONDS, "reset")
        .when(offset < -tolerance_seconds, "behind")
        .when(offset > tolerance_seconds, "ahead")
        .otherwise("in_step")
    )
    return hourly_medians.withColumns(
        {"offset_seconds": offset, "clock_state": state}
    ).drop("median")


def _with_delay(readings: DataFrame) -> DataFrame:
    delay = col("processing_timestamp").cast("long") - col("timestamp")
    valid_readings = readings.filter(
        present("machine_id", "timestamp", "processing_timestamp")
    )
    return valid_readings.withColumn("delay", delay)
