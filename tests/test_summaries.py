"""Check sketch error bounds and that per-machine sampling is uniform and deterministic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from floorpulse.functions.epochs import DAY
from floorpulse.operators import summaries
from floorpulse.plans import sensors
from floorpulse.plans.inputs import read_archive
from floorpulse.schema import MAIN_SENSORS
from floorpulse.sources.tables import table_path
from tests.builders import MIDNIGHT, epoch_to_datetime, make_reading, make_readings_df
from tests.comparing import collect_sorted_rows

DISTINCT_COUNT_COLUMNS = ("record_id", "machine_id", "operator_id")


@pytest.fixture(scope="module")
def crowded_dir(spark, odd_rows, tmp_path_factory):
    """Write the edge-case readings plus enough synthetic rows to force sketches to approximate."""
    synthetic_df = spark.range(120_000).selectExpr(
        "concat('M-', id % 5000) AS machine_id",
        "concat('id-', id % 100000) AS record_id",
        "if(id % 3 = 0, NULL, 'Hall') AS location",
        f"CAST({MIDNIGHT} + id AS INT) AS timestamp",
        "CAST(id AS DOUBLE) AS temperature",
        "exp(hash(id) / 2e8) AS vibration",
    )
    edge_case_df = make_readings_df(spark, odd_rows["sensor_readings"])
    data_dir = str(tmp_path_factory.mktemp("crowded-fleet"))
    readings_df = edge_case_df.unionByName(synthetic_df, allowMissingColumns=True)
    readings_df.write.parquet(table_path(data_dir, "sensor_readings"))
    return data_dir


def collect_dated_rows(readings_df, *columns):
    rows = (
        readings_df.dropna(subset="timestamp")
        .select("location", "timestamp", *columns)
        .collect()
    )
    return [
        (location, epoch_to_datetime(second).date(), values)
        for location, second, *values in rows
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, crowded_dir):
    groups = defaultdict(list)
    for location, day, values in collect_dated_rows(
        read_archive(spark, crowded_dir), *MAIN_SENSORS
    ):
        for sensor, value in zip(MAIN_SENSORS, values):
            if value is not None and math.isfinite(value):
                groups["location_day", location, day, sensor].append(value)
                groups["fleet", None, None, sensor].append(value)

    actual = collect_sorted_rows(sensors.approx_sensor_quantiles(spark, crowded_dir))
    assert {row[:4]: row[4] for row in actual} == {
        key: len(group_values) for key, group_values in groups.items()
    }
    for *group_key, count, p50, p95, p99 in actual:
        sorted_values = np.sort(groups[tuple(group_key)])
        for quantile, estimate in [(0.5, p50), (0.95, p95), (0.99, p99)]:
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_distinct_counts_roll_up_without_double_counting(spark, crowded_dir):
    groups = defaultdict(list)
    for location, day, values in collect_dated_rows(
        read_archive(spark, crowded_dir), *DISTINCT_COUNT_COLUMNS
    ):
        groups["location_day", location, day].append(values)
        groups["location", location, None].append(values)
        groups["day", None, day].append(values)
        groups["fleet", None, None].append(values)

    actual = collect_sorted_rows(sensors.approx_distinct_counts(spark, crowded_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(group_values) for key, group_values in groups.items()
    }
    for row in actual:
        for estimate, column_values in zip(row[4:], zip(*groups[row[:3]]), strict=True):
            exact_count = len(set(column_values) - {None})
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_sample_selects_up_to_thirty_messages_per_machine(spark, odd_dir, odd_rows):
    timestamps_by_message = defaultdict(set)
    for row in odd_rows["sensor_readings"]:
        if None not in (message_key := (row["machine_id"], row["record_id"])):
            timestamps_by_message[message_key] |= {row["timestamp"]} - {None}
    message_counts = Counter(machine for machine, _ in timestamps_by_message)

    sample = collect_sorted_rows(sensors.sample_readings_per_machine(spark, odd_dir))
    sample_counts = Counter(machine for machine, _ in {row[:2] for row in sample})
    assert sample_counts == {
        machine: min(total, 30) for machine, total in message_counts.items()
    }
    assert len(sample) == sample_counts.total()
    for machine, record_id, event_time, total, weight in sample:
        assert event_time == min(
            timestamps_by_message[machine, record_id], default=None
        )
        assert (total, weight) == (
            message_counts[machine],
            total / sample_counts[machine],
        )


def test_sample_is_uniform_and_deterministic_for_given_seed(spark):
    rows = [
        make_reading(DAY * day, f"M-{machine}", record_id=str(day))
        for machine in range(60)
        for day in [*range(40), *[0] * 20]
    ]

    def collect_sample(input_rows, seed):
        return collect_sorted_rows(
            summaries.sample_per_machine(make_readings_df(spark, input_rows), 10, seed)
        )

    sample = collect_sample(rows, seed=1)
    assert sample == collect_sample(rows[::-1], seed=1) != collect_sample(rows, seed=2)
    first_half_count = sum(
        event_time < MIDNIGHT + 20 * DAY for _, _, event_time, *_ in sample
    )
    assert abs(first_half_count / len(sample) - 0.5) <= 2 / math.sqrt(len(sample))
