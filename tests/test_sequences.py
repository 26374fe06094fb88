"""Check block-wise sequence operators against sequential reference implementations."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from floorpulse.functions.epochs import DAY, slot
from floorpulse.operators import sequences
from floorpulse.operators.signals import exponential_moving_average
from floorpulse.plans.sensors import smooth_vibration
from tests.builders import make_reading, make_readings_df
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def series():
    """Return (second, value) points per machine, with short intervals and multi-block gaps."""
    rng = random.Random(5)

    def generate_points(count):
        steps = (
            rng.choice([1, 1, 1, 2, 9, 10, 11, 500, DAY // 2, 3 * DAY])
            for _ in range(count)
        )
        return [(second, rng.choice([1, 1, 1, 4, -2])) for second in accumulate(steps)]

    busy_points = [(second - 40 * DAY, value) for second, value in generate_points(400)]
    return {
        "busy": busy_points,
        "quiet": generate_points(20),
        "once": generate_points(1),
        None: generate_points(20),
    }


@pytest.fixture(scope="module")
def frame(spark, series):
    rows = [(machine, *point) for machine, points in series.items() for point in points]
    random.Random(6).shuffle(rows)
    return spark.createDataFrame(rows, "machine_id string, second long, value long")


@pytest.mark.parametrize("span", [1, 10, DAY])
def test_trailing_sums_and_maxima(frame, series, span):
    input_df = frame.withColumn("peak", col("value"))
    result_df = sequences.with_trailing_aggregates(
        input_df, ["machine_id"], "second", span, ["value"], ["peak"]
    )
    expected = []
    for machine, points in series.items():
        for second, _ in points:
            window_values = [
                value
                for other_second, value in points
                if 1 <= second - other_second <= span
            ]
            expected.append(
                (machine, second, sum(window_values), max(window_values, default=None))
            )
    assert_same_rows(collect_sorted_rows(result_df.drop("value", "peak")), expected)


@pytest.mark.parametrize("widths", [[], [10], [3, 1000]])
def test_running_sums(frame, series, widths):
    result_df = sequences.with_running_aggregates(
        frame, ["machine_id"], "second", widths, value=F.sum
    )
    expected = []
    for machine, points in series.items():
        prefix_sums = [None, *accumulate(value for _, value in points)]
        expected += [
            (machine, *point, prev_sum, prefix_sums[-1])
            for point, prev_sum in zip(points, prefix_sums)
        ]
    columns = (*frame.columns, "value_before", "value_total")
    assert_same_rows(collect_sorted_rows(result_df, *columns), expected)


def test_previous_row_is_found_across_empty_blocks(frame, series):
    blocks = [slot("second", 10), slot("second", 2 * DAY)]
    value_changed = col("value") != col("previous.value")
    result_df = sequences.with_previous_row(
        frame,
        ["machine_id"],
        ["second"],
        ["second", "value"],
        blocks,
        keep=value_changed,
    )
    expected = [
        (machine, second, prev_second)
        for machine, points in series.items()
        for (prev_second, prev_value), (second, value) in zip(points, points[1:])
        if value != prev_value
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "machine_id", "second", "previous.second"),
        expected,
    )


@pytest.mark.parametrize(("max_gap", "min_points"), [(None, 1), (10, 2), (DAY, 4)])
def test_runs_span_day_boundaries(frame, series, max_gap, min_points):
    expected = []
    for machine, points in series.items():
        new_run_flags = (
            value != prev_value
            or (max_gap is not None and second - prev_second > max_gap)
            for (prev_second, prev_value), (second, value) in zip(points, points[1:])
        )
        for _, run_points in groupby(
            zip(accumulate(new_run_flags, initial=0), points), lambda pair: pair[0]
        ):
            seconds = [second for _, (second, _) in run_points]
            if len(seconds) >= min_points:
                expected.append((machine, seconds[0], seconds[-1], len(seconds)))
    result_df = sequences.find_runs(frame, "value", max_gap, min_points)
    assert_same_rows(
        collect_sorted_rows(result_df.drop("value", "following")), expected
    )


def compute_reference_ewma(rows, half_life):
    points = {}
    for row in rows:
        key = (row["machine_id"], row["timestamp"])
        value = row["vibration"]
        if None not in (*key, value) and 0 <= value <= 5:
            points[key] = max(value, points.get(key, value))
    state_by_machine, result = {}, []
    for (machine, second), value in sorted(points.items()):
        prev_second, prev_ewma = state_by_machine.get(machine, (second, value))
        decay = 0.5 ** ((second - prev_second) / half_life)
        state_by_machine[machine] = (second, decay * prev_ewma + (1 - decay) * value)
        result.append((machine, second, value, state_by_machine[machine][1]))
    return result


def test_ewma_matches_reference_on_edge_cases(spark, odd_dir, odd_rows):
    expected = compute_reference_ewma(odd_rows["sensor_readings"], 600)
    assert_same_rows(collect_sorted_rows(smooth_vibration(spark, odd_dir)), expected)


def test_ewma_does_not_reset_in_long_dense_series(spark):
    rng = random.Random(7)
    rows = [
        make_reading(second, vibration=rng.uniform(0, 5))
        for second in range(0, 9000, 2)
    ]
    result_df = exponential_moving_average(make_readings_df(spark, rows), half_life=3)
    assert_same_rows(collect_sorted_rows(result_df), compute_reference_ewma(rows, 3))
