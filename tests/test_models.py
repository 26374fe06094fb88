"""Model tests covering holdout accuracy, brute-force references and insufficient training data."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit, unix_seconds

from floorpulse.functions.epochs import HOUR, to_epoch_seconds
from floorpulse.models import condition, joint_anomalies, maintenance_risk
from floorpulse.models.evaluation import area_under_roc, mean_absolute_errors
from floorpulse.models.operating_modes import (
    MODE_SENSORS,
    fit_modes,
    aggregate_sensor_windows,
    with_mode,
)
from floorpulse.models.power_forecast import forecast_day
from floorpulse.plans import decoding, live, predictions
from floorpulse.plans.inputs import read_archive
from floorpulse.schema import NEEDS_MAINTENANCE, NORMAL_RANGES
from tests.builders import MIDNIGHT, make_reading, make_readings_df, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows

HOLDOUT_START = to_epoch_seconds("2025-03-08")


@pytest.fixture(scope="module")
def odd_readings(spark, odd_dir):
    return read_archive(spark, odd_dir)


def test_maintenance_risk_meets_holdout_auc_threshold(spark, large_sample_dir):
    predicted = predictions.predict_maintenance_need(spark, large_sample_dir)
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(predicted, "risk"))
    assert area_under_roc(predicted, "risk") >= 0.7


def test_risk_labels_use_24_hour_horizon(odd_readings, odd_rows):
    maintenance_flags = {}
    for row in odd_rows["sensor_readings"]:
        if None not in (row["machine_id"], row["timestamp"]):
            hour = (row["machine_id"], row["timestamp"] // HOUR)
            maintenance_flags[hour] = (
                maintenance_flags.get(hour, False) or row["status"] == NEEDS_MAINTENANCE
            )
    expected = []
    for (machine, hour), needs_maintenance in maintenance_flags.items():
        future_flags = {
            maintenance_flags.get((machine, hour + offset)) for offset in range(1, 25)
        } - {None}
        if not needs_maintenance:
            expected.append((machine, hour * HOUR, max(future_flags, default=None)))
    examples = maintenance_risk.build_hourly_examples(odd_readings)
    assert_same_rows(
        collect_sorted_rows(examples, "machine_id", "hour_start", "label"), expected
    )


def test_risk_features_do_not_leak_future_readings(odd_readings):
    def collect_features(readings):
        examples = maintenance_risk.build_hourly_examples(readings).drop("label")
        return collect_sorted_rows(
            examples.where(unix_seconds("hour_start") < MIDNIGHT)
        )

    past_readings = odd_readings.where(col("timestamp") < MIDNIGHT)
    assert_same_rows(collect_features(odd_readings), collect_features(past_readings))


def test_reloaded_condition_model_meets_auc_threshold_on_log(spark, large_sample_dir):
    scored = live.stream_score_maintenance(spark, large_sample_dir)
    assert area_under_roc(scored, "score") >= 0.8


def test_every_record_with_machine_id_is_scored_once(spark, odd_dir):
    scored = live.stream_score_maintenance(spark, odd_dir).where(
        "score BETWEEN 0 AND 1"
    )
    decoded = decoding.decode_log_records(spark, odd_dir).dropna(subset="machine_id")
    columns = (
        "log_partition",
        "log_offset",
        "machine_id",
        col("status") == NEEDS_MAINTENANCE,
    )
    assert collect_sorted_rows(scored.drop("score")) == collect_sorted_rows(
        decoded, *columns
    )


def test_error_classifier_meets_accuracy_threshold(spark, large_sample_dir):
    predicted = predictions.classify_error_codes(spark, large_sample_dir)
    assert (
        predicted.where("predicted_code = error_code").count()
        >= 0.7 * predicted.count()
        >= 70
    )


def test_power_imputation_outperforms_mean_baseline(spark, large_sample_dir):
    imputed = predictions.impute_power_draw(spark, large_sample_dir)
    is_holdout = col("timestamp") >= HOLDOUT_START
    mean = imputed.where(~is_holdout).agg(avg("measured_kw")).first()[0]
    holdout = imputed.where(is_holdout).withColumn("mean", lit(mean))
    errors = mean_absolute_errors(holdout, "measured_kw", "estimated_kw", "mean")
    assert errors["estimated_kw"] <= 0.4 * errors["mean"]


def test_every_edge_case_reading_gets_valid_predictions(odd_readings):
    predicted = (
        odd_readings.transform(
            condition.with_filled_power, condition.fit_power_model(odd_readings)
        )
        .transform(
            condition.with_predicted_code, condition.fit_error_classifier(odd_readings)
        )
        .transform(
            condition.with_maintenance_score,
            condition.fit_maintenance_score(odd_readings),
        )
        .collect()
    )
    assert len(predicted) == odd_readings.count()
    for row in predicted:
        assert 0 <= row.score <= 1 and 0.5 <= row.estimated_kw <= 10
        assert row.filled_kw == (
            row.estimated_kw if row.is_imputed else row.power_consumption_kw
        )
        assert row.predicted_code in ("E1", "e1", "E2")


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], (None, None, 0.5)),
        (
            [{"status": "idle", "error_code": "E9", "power_consumption_kw": 2.0}],
            (2.0, "E9", 0.0),
        ),
    ],
    ids=["no rows", "one row"],
)
def test_insufficient_training_data_yields_constant_predictions(
    spark, odd_readings, training, expected
):
    training = make_readings_df(spark, training)
    predicted = (
        odd_readings.transform(
            condition.with_filled_power, condition.fit_power_model(training)
        )
        .transform(
            condition.with_predicted_code, condition.fit_error_classifier(training)
        )
        .transform(
            condition.with_maintenance_score, condition.fit_maintenance_score(training)
        )
        .select("estimated_kw", "predicted_code", "score")
    )
    assert_same_rows(collect_sorted_rows(predicted.distinct()), [expected])


def test_four_modes_explain_most_of_the_variance(spark, sample_dir):
    labelled = predictions.cluster_operating_modes(spark, sample_dir).toPandas()
    range_widths = [np.ptp(NORMAL_RANGES[sensor]) for sensor in MODE_SENSORS.values()]
    scaled = labelled[list(MODE_SENSORS)].to_numpy() / range_widths
    assert (
        labelled.squared_distance.sum()
        <= 0.3 * ((scaled - scaled.mean(axis=0)) ** 2).sum()
    )
    power_by_mode = labelled.groupby("operating_mode").avg_power.mean()
    assert list(power_by_mode.sort_values().index) == [0, 1, 2, 3]


def test_seeded_modes_are_independent_of_row_order(odd_readings):
    windows = aggregate_sensor_windows(odd_readings)
    first, second = (fit_modes(df, seed=3) for df in (windows, windows.repartition(3)))
    assert_same_rows(
        collect_sorted_rows(with_mode(windows, first)),
        collect_sorted_rows(with_mode(windows, second)),
    )


@pytest.mark.parametrize(
    "powers", [[], [2.0, 2.0, 9.0], [1.0] * 200 + [2.0, 2.1, 9.0]], ids=len
)
def test_mode_count_is_reduced_only_with_too_few_distinct_windows(spark, powers):
    other_sensors = {"temperature": 50.0, "vibration": 1.0, "motor_current_amps": 9.0}
    rows = [
        make_reading(300 * index, power_consumption_kw=kw, **other_sensors)
        for index, kw in enumerate(powers)
    ]
    centroids = fit_modes(aggregate_sensor_windows(make_readings_df(spark, rows)))
    assert [centroid["avg_power"] for centroid in centroids] == pytest.approx(
        sorted(set(powers))
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, odd_dir, odd_rows):
    def is_in_normal_range(row, sensor):
        low, high = NORMAL_RANGES[sensor]
        return row[sensor] is not None and low <= row[sensor] <= high

    sensors = joint_anomalies.JOINT_SENSORS
    training, holdout = [], []
    for row in odd_rows["sensor_readings"]:
        if row["timestamp"] is not None and all(
            is_in_normal_range(row, sensor) for sensor in sensors
        ):
            vector = np.array([row[sensor] for sensor in sensors])
            if row["timestamp"] >= HOLDOUT_START:
                holdout.append((row, vector))
            elif not row["error_code"]:
                training.append(vector)
    mean = np.mean(training, axis=0)
    precision = np.linalg.inv(np.cov(training, rowvar=False))
    expected = []
    for row, vector in holdout:
        score = float((vector - mean) @ precision @ (vector - mean))
        identifiers = (row["record_id"], row["machine_id"], row["timestamp"])
        expected.append((*identifiers, score, score > 20.5))
    assert_same_rows(
        collect_sorted_rows(predictions.multivariate_anomaly_scores(spark, odd_dir)),
        expected,
    )


@pytest.mark.parametrize("vibration", ["0.1D", "temperature / 30"])
def test_singular_covariance_yields_null_scores(odd_readings, vibration):
    degenerate = odd_readings.withColumn("vibration", expr(vibration))
    scored = joint_anomalies.score_anomalies(
        degenerate, joint_anomalies.fit_normal_behaviour(degenerate)
    )
    assert set(collect_sorted_rows(scored, "score", "is_anomaly")) == {(None, None)}


def test_forecast_outperforms_mean_baseline(spark, large_sample_dir):
    forecast = predictions.forecast_location_power(spark, large_sample_dir)
    errors = mean_absolute_errors(forecast, "actual_kw", "forecast_kw", "baseline_kw")
    assert errors["forecast_kw"] <= 0.85 * errors["baseline_kw"]


def test_forecast_covers_all_hours_without_target_day_leakage(odd_readings):
    def collect_forecast(readings):
        return collect_sorted_rows(
            forecast_day(readings, HOLDOUT_START).drop("actual_kw")
        )

    rows = collect_forecast(odd_readings)
    assert len(rows) == 24 * len({location for location, *_ in rows}) > 0
    assert all(0.5 <= kw <= 10 for _, _, kw, _ in rows)
    assert_same_rows(
        rows, collect_forecast(odd_readings.where(col("timestamp") < HOLDOUT_START))
    )


def brute_force_optimal_cuts(values):
    def compute_cost(bounds):
        return sum(np.var(values[a:b]) * (b - a) + 0.5 for a, b in pairwise(bounds))

    end = len(values)
    candidates = [
        (0, *cuts, end)
        for count in range(end)
        for cuts in combinations(range(1, end), count)
    ]
    best = min(
        candidates, key=lambda bounds: (round(compute_cost(bounds), 9), bounds[::-1])
    )
    return best, float(compute_cost(best))


def test_change_points_match_brute_force_optimum(spark, tmp_path):
    rng = random.Random(11)
    rows = [
        make_reading(0, status="idle", vibration=1.0),
        make_reading(0, status="active"),
    ]
    expected = []
    for machine in map(str, range(40)):
        values = [
            rng.choice([0.0, 1.0, 1.0, 2.0, 4.5]) for _ in range(rng.randint(1, 9))
        ]
        starts = sorted(HOUR * hour for hour in rng.sample(range(60), len(values)))
        rows += [
            make_reading(start + second, machine, status="active", vibration=value)
            for start, value in zip(starts, values)
            for second in (0, HOUR - 1)
        ]
        bounds, cost = brute_force_optimal_cuts(values)
        for segment_number, (a, b) in enumerate(pairwise(bounds), 1):
            span = (MIDNIGHT + starts[a], MIDNIGHT + starts[b - 1], b - a)
            expected.append(
                (machine, segment_number, *span, float(np.mean(values[a:b])), cost)
            )
    actual = predictions.vibration_change_points(
        spark, write_tables(tmp_path, sensor_readings=rows)
    )
    assert_same_rows(collect_sorted_rows(actual), expected)
