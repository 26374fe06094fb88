"""Per-reading models for maintenance scoring, error classification and power imputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from floorpulse.functions.readings import (
    has_error,
    in_range,
    null_if_out_of_range,
    present,
)
from floorpulse.models.linear import (
    LinearModel,
    fit_binary_classifier,
    fit_multiclass_classifier,
    fit_regression,
)
from floorpulse.schema import CONDITION_SENSORS, NEEDS_MAINTENANCE, NORMAL_RANGES

POWER = "power_consumption_kw"
POWER_PREDICTORS = ("motor_current_amps", "temperature", "vibration")


def fit_maintenance_score(readings: DataFrame) -> LinearModel:
    """Fit a classifier that predicts the needs-maintenance status from the six sensors."""
    features = _build_features(CONDITION_SENSORS)
    train_df = readings.filter(present("status")).withColumns(features)
    return fit_binary_classifier(
        train_df, list(features), col("status") == NEEDS_MAINTENANCE
    )


def with_maintenance_score(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``score`` and, where the status is known, the true ``label``. Supports streaming."""
    label = col("status") == NEEDS_MAINTENANCE
    return _predict(readings, CONDITION_SENSORS, label=label, score=model.probability())


def fit_error_classifier(readings: DataFrame) -> LinearModel:
    """Fit a classifier that predicts a faulty reading's error code from the six sensors."""
    features = _build_features(CONDITION_SENSORS)
    train_df = readings.filter(has_error()).withColumns(features)
    return fit_multiclass_classifier(train_df, list(features), "error_code")


def with_predicted_code(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_code`` as a cross-check on the error code reported by the machine."""
    return _predict(readings, CONDITION_SENSORS, predicted_code=model.likeliest_class())


def fit_power_model(readings: DataFrame) -> LinearModel:
    """Fit a regression of in-range power readings on current, temperature and vibration."""
    features = _build_features(POWER_PREDICTORS)
    train_df = readings.filter(in_range(POWER)).withColumns(features)
    return fit_regression(train_df, list(features), col(POWER))


def with_filled_power(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``filled_kw``: the measured power if it is in range, otherwise the model's estimate."""
    low, high = NORMAL_RANGES[POWER]
    raw_estimate = model.estimate()
    estimate = (
        when(raw_estimate < low, low)
        .when(raw_estimate > high, high)
        .otherwise(raw_estimate)
    )
    return _predict(
        readings,
        POWER_PREDICTORS,
        measured_kw=null_if_out_of_range(POWER),
        is_imputed=null_if_out_of_range(POWER).isNull(),
        estimated_kw=estimate,
        filled_kw=coalesce(null_if_out_of_range(POWER), estimate),
    )


def _build_features(sensors: Sequence[str]) -> dict[str, Column]:
    """Build sensor feature columns, with sentinels and other out-of-range values set to null."""
    return {
        f"plausible_{sensor}": null_if_out_of_range(sensor).cast("double")
        for sensor in sensors
    }


def _predict(
    readings: DataFrame, sensors: Sequence[str], **outputs: Column
) -> DataFrame:
    features = _build_features(sensors)
    return readings.withColumns(features).withColumns(outputs).drop(*features)
