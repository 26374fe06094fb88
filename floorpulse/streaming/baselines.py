"""Compare streaming readings against each machine's historical vibration baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from floorpulse.functions.readings import in_range, present
from floorpulse.operators.skew import join_lookup

BASELINE_KEYS = ("machine_id", "status")
BASELINE_FIELDS = (*BASELINE_KEYS, "vibration")


def vibration_baselines(
    history: DataFrame, min_readings: int = 30, min_stddev: float = 0.01
) -> DataFrame:
    """Compute the mean and standard deviation of vibration per machine and status.

    Groups with too few readings or too little variance are excluded as unreliable.
    """
    return (
        _filter_valid_readings(history)
        .groupBy(*BASELINE_KEYS)
        .agg(
            count("*").alias("readings"),
            avg("vibration").alias("baseline_mean"),
            stddev_samp("vibration").alias("deviation"),
        )
        .filter((col("readings") >= min_readings) & (col("deviation") >= min_stddev))
        .drop("readings")
    )


def baseline_deviations(
    readings: DataFrame, baselines: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return readings with an absolute z-score above ``threshold`` or with no baseline."""
    z_score = (col("vibration") - col("baseline_mean")) / col("deviation")
    finding = (
        when(col("baseline_mean").isNull(), "no_baseline")
        .when(z_score > threshold, "high")
        .when(z_score < -threshold, "low")
    )
    return (
        join_lookup(_filter_valid_readings(readings), baselines, BASELINE_KEYS, "left")
        .withColumns({"z_score": z_score, "finding": finding})
        .select(*readings.columns, "baseline_mean", "z_score", "finding")
        .filter(present("finding"))
    )


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(present(*BASELINE_KEYS) & in_range("vibration"))
