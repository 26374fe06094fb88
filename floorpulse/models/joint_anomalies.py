"""Multivariate anomaly detection on in-range sensor readings, using Mahalanobis distance."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_samp, lit

from floorpulse.functions.readings import has_error, in_range
from floorpulse.schema import MAIN_SENSORS

JOINT_SENSORS = (*MAIN_SENSORS, "motor_current_amps", "bearing_wear_mm")

# The 99.9th percentile score for five normally distributed sensors (chi-squared, df=5).
ANOMALY_THRESHOLD = 20.5

# A correlation matrix with an eigenvalue below this is numerically singular.
_MIN_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class NormalBehaviour:
    """Baseline sensor means and sample covariances. Scores are null unless ``is_regular``."""

    sensors: list[str]
    means: list[float | None]
    covariances: list[list[float | None]]
    is_regular: bool


def fit_normal_behaviour(readings: DataFrame) -> NormalBehaviour:
    """Fit the baseline in one pass over the error-free readings with all sensors in range."""
    sensors = list(JOINT_SENSORS)
    count, has_variance, means, covariances = (
        readings.filter(in_range(*sensors) & ~has_error())
        .agg(
            F.count("*"),
            array(*[F.min(sensor) < F.max(sensor) for sensor in sensors]),
            array(*map(avg, sensors)),
            array(
                *[
                    array(*[covar_samp(*sorted((a, b))) for b in sensors])
                    for a in sensors
                ]
            ),
        )
        .first()
    )
    is_invertible = (
        count > len(sensors)
        and all(has_variance)
        and _is_invertible(np.array(covariances))
    )
    return NormalBehaviour(sensors, means, covariances, is_invertible)


def score_anomalies(
    readings: DataFrame, baseline: NormalBehaviour, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return in-range readings with ``score`` (squared Mahalanobis distance) and ``is_anomaly``."""
    score = lit(None).cast("double")
    if baseline.is_regular:
        deviations = [
            col(sensor) - mean for sensor, mean in zip(baseline.sensors, baseline.means)
        ]
        whitening = np.linalg.inv(np.linalg.cholesky(baseline.covariances)).tolist()
        whitened = [
            sum(
                deviation * weight
                for deviation, weight in zip(deviations, row[: index + 1])
            )
            for index, row in enumerate(whitening)
        ]
        score = sum(value * value for value in whitened)
    scored = readings.filter(in_range(*baseline.sensors)).withColumn("score", score)
    return scored.withColumn("is_anomaly", col("score") > threshold)


def _is_invertible(covariances: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariances))
    correlations = covariances / np.outer(stddevs, stddevs)
    return bool(np.linalg.eigvalsh(correlations)[0] > _MIN_EIGENVALUE)
