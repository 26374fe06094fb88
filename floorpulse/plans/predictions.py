"""Queries that fit a model on earlier readings and apply it to later ones."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, unix_seconds

from floorpulse.functions.epochs import to_epoch_seconds
from floorpulse.functions.readings import has_error, present
from floorpulse.models import (
    change_points,
    condition,
    evaluation,
    joint_anomalies,
    maintenance_risk,
    operating_modes,
    power_forecast,
    status_outlook,
)
from floorpulse.models.store import save_model
from floorpulse.operators.decode import with_event_time
from floorpulse.plans.inputs import read_archive
from floorpulse.sources.storage import checkpointed, new_run_folder, materialize_parquet

logger = logging.getLogger(__name__)


def predict_maintenance_need(
    spark: SparkSession,
    data_dir: str,
    train_before: str = "2025-03-06",
    predict_from: str = "2025-03-07",
) -> DataFrame:
    """Predict the risk of a maintenance request within a day for each healthy machine-hour.

    The one-day gap between the training and prediction periods prevents label leakage.
    """
    examples = checkpointed(
        maintenance_risk.build_hourly_examples(read_archive(spark, data_dir))
    )
    hour_start = unix_seconds("hour_start")
    model = maintenance_risk.fit_risk_model(
        examples.filter(hour_start < to_epoch_seconds(train_before))
    )
    save_model(spark, model, new_run_folder(spark, "risk-model"))
    test_df = examples.filter(
        (hour_start >= to_epoch_seconds(predict_from)) & present("label")
    )
    predictions = maintenance_risk.with_risk(test_df, model)
    logger.info(
        "Area under the ROC curve: %s", evaluation.area_under_roc(predictions, "risk")
    )
    return predictions


def classify_error_codes(
    spark: SparkSession, data_dir: str, train_before: str = "2025-03-08"
) -> DataFrame:
    """Predict the code of each error in the test period from its sensor values alone.

    A mismatch with the reported code suggests that the machine's self-diagnosis needs review.
    """
    train_df, test_df = _split_by_time(
        read_archive(spark, data_dir).filter(has_error()), train_before
    )
    predictions = condition.with_predicted_code(
        test_df, condition.fit_error_classifier(train_df)
    )
    path = new_run_folder(spark, "error-code-confusion")
    counts = materialize_parquet(
        evaluation.confusion_counts(predictions, "error_code", "predicted_code"), path
    )
    top_counts = [tuple(row) for row in counts.orderBy(desc("count")).take(20)]
    logger.info(
        "Counts per true and predicted code are in %s; the largest: %s",
        path,
        top_counts,
    )
    return predictions.select(
        "record_id", "machine_id", "event_time", "error_code", "predicted_code"
    )


def impute_power_draw(
    spark: SparkSession, data_dir: str, train_before: str = "2025-03-08"
) -> DataFrame:
    """Return each reading's power, imputing missing or out-of-range values from other sensors.

    Imputation avoids the downward bias that zero-filling introduces in the means.
    """
    readings = read_archive(spark, data_dir)
    train_df, test_df = _split_by_time(readings, train_before)
    model = condition.fit_power_model(train_df)
    test_predictions = condition.with_filled_power(test_df, model)
    mae_by_column = evaluation.mean_absolute_errors(
        test_predictions, "measured_kw", "estimated_kw"
    )
    logger.info(
        "Mean absolute error on later measured readings: %s kW",
        mae_by_column["estimated_kw"],
    )
    power_columns = ("measured_kw", "is_imputed", "estimated_kw", "filled_kw")
    imputed_df = condition.with_filled_power(readings, model)
    return imputed_df.select("record_id", "machine_id", "timestamp", *power_columns)


def cluster_operating_modes(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Fit and save four operating mode clusters, and label each machine's five-minute windows.

    Modes are numbered by ascending power. They describe how a machine runs, regardless of its
    reported status.
    """
    windows = checkpointed(
        operating_modes.aggregate_sensor_windows(read_archive(spark, data_dir))
    )
    centroids = operating_modes.fit_modes(windows, seed=seed)
    save_model(spark, centroids, new_run_folder(spark, "operating-modes"))
    return operating_modes.with_mode(windows, centroids)


def multivariate_anomaly_scores(
    spark: SparkSession, data_dir: str, train_before: str = "2025-03-08"
) -> DataFrame:
    """Fit and save a multivariate sensor baseline, and score test-period readings for anomalies.

    This detects combinations, such as high current at low power, that per-sensor thresholds miss.
    """
    train_df, test_df = _split_by_time(read_archive(spark, data_dir), train_before)
    model = joint_anomalies.fit_normal_behaviour(train_df)
    save_model(spark, model, new_run_folder(spark, "normal-behaviour"))
    scored_df = joint_anomalies.score_anomalies(test_df, model)
    return scored_df.select(
        "record_id", "machine_id", "event_time", "score", "is_anomaly"
    )


def forecast_location_power(
    spark: SparkSession, data_dir: str, day: str = "2025-03-09"
) -> DataFrame:
    """Forecast hourly mean power per location for ``day`` from the preceding days.

    Each row includes the actual value and a constant mean baseline for evaluating the forecast.
    """
    forecast = checkpointed(
        power_forecast.forecast_day(
            read_archive(spark, data_dir), to_epoch_seconds(day)
        )
    )
    mae_by_column = evaluation.mean_absolute_errors(
        forecast, "actual_kw", "forecast_kw", "baseline_kw"
    )
    logger.info("Mean absolute errors in kW: %s", mae_by_column)
    return forecast


def status_markov_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five-minute and one-hour status transition probabilities per location."""
    return status_outlook.forecast_status_transitions(read_archive(spark, data_dir))


STATUS_MARKOV_OUTLOOK_SQL = """
    WITH RECURSIVE known AS (SELECT unnest(['active', 'idle', 'maintenance_required']) AS status),
    states AS (
        SELECT machine_id, location, floor(timestamp / 300) AS slot,
               last(status ORDER BY timestamp, status) AS state
        FROM sensor_readings SEMI JOIN known USING (status) GROUP BY ALL),
    moves AS (
        SELECT location, a.state AS left_state, b.state AS entered_state
        FROM states AS a JOIN states AS b USING (machine_id, location) WHERE b.slot = a.slot + 1),
    steps AS (
        SELECT location, a.status AS from_status, b.status AS to_status,
               count(*) FILTER (left_state = a.status AND entered_state = b.status)
                   AS transition_count,
               coalesce(transition_count / nullif(count(*) FILTER (left_state = a.status), 0),
                        CAST(a.status = b.status AS DOUBLE)) AS step_probability
        FROM moves, known AS a, known AS b GROUP BY location, a.status, b.status),
    walks AS (
        SELECT location, from_status, to_status, step_probability AS chance, 1 AS taken FROM steps
        UNION ALL
        SELECT w.location, w.from_status, s.to_status, sum(chance * step_probability), taken + 1
        FROM walks AS w JOIN steps AS s ON s.location = w.location AND s.from_status = w.to_status
        WHERE taken < 12 GROUP BY ALL)
    SELECT steps.*, chance AS hour_probability
    FROM steps JOIN walks USING (location, from_status, to_status) WHERE taken = 12"""


def vibration_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each machine's vibration history into segments with a stable level.

    A change point indicates an event such as a part coming loose or a repair.
    """
    return change_points.detect_level_segments(read_archive(spark, data_dir))


def _split_by_time(readings: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split readings into a training set before ``cutoff`` and a test set with ``event_time``."""
    is_before_cutoff = col("timestamp") < to_epoch_seconds(cutoff)
    return readings.filter(is_before_cutoff), with_event_time(
        readings.filter(~is_before_cutoff)
    )
