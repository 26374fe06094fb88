"""Check that stateful streams give the same results across micro-batches and restarts."""

import random
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from floorpulse.functions.epochs import DAY, HOUR
from floorpulse.plans import decoding, live
from floorpulse.schema import READING_SCHEMA
from floorpulse.sources.sinks import parquet_sink
from floorpulse.sources.storage import get_shared_folder
from floorpulse.sources.tables import stream_parquet
from floorpulse.sources.versioned import VersionedTable
from floorpulse.streaming import sessions, windows
from floorpulse.streaming.adaptive import AdaptiveAnomalyModel
from floorpulse.streaming.alarms import overheat_alarm_writer
from floorpulse.streaming.escalations import escalation_writer
from floorpulse.streaming.heavy_hitters import heavy_hitters_writer
from floorpulse.streaming.lifecycle import run_stream
from floorpulse.streaming.machine_state import machine_state_writer, read_machine_state
from floorpulse.streaming.table_writers import appending_writer
from tests.builders import (
    MIDNIGHT,
    NAN,
    append_parquet_file,
    make_reading,
    storage_outage,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def pieces(odd_rows):
    """Split the edge-case readings into three batches at times when many machines report."""
    boundaries = (MIDNIGHT + DAY - 600, MIDNIGHT + DAY + 900)
    batches = [[], [], []]
    for row in odd_rows["sensor_readings"]:
        batches[
            sum((row["timestamp"] or 0) >= boundary for boundary in boundaries)
        ].append(row)
    return batches


def run_incrementally(spark, base_dir, batches, make_writer):
    """Write each batch to the landing directory and restart the stream from the same checkpoint."""
    for batch in batches:
        append_parquet_file(base_dir / "landing", batch)
        writer = make_writer(
            stream_parquet(spark, f"{base_dir}/landing", READING_SCHEMA)
        )
        run_stream(
            spark, writer, f"{base_dir}/checkpoint", settings=sessions.SESSION_SETTINGS
        )


def run_incrementally_with_state(spark, base_dir, batches, make_writer):
    tables = [
        VersionedTable(spark, f"{base_dir}/{name}") for name in ("output", "carried")
    ]
    run_incrementally(spark, base_dir, batches, lambda df: make_writer(df, *tables))
    return tables[0].read()


@pytest.mark.parametrize(
    ("transform", "statement"),
    [
        (windows.sliding_location_metrics, live.STREAM_SLIDING_LOCATION_METRICS_SQL),
        (sessions.reporting_sessions, live.STREAM_REPORTING_SESSIONS_SQL),
        (sessions.silence_alerts, live.STREAM_SILENCE_ALERTS_SQL),
    ],
    ids=["sliding", "sessions", "silences"],
)
def test_windows_and_sessions_persist_across_restarts(
    spark, tmp_path, pieces, odd_dir, transform, statement
):
    sink = parquet_sink(f"{tmp_path}/output")
    run_incrementally(spark, tmp_path, pieces, lambda df: sink.writer(transform(df)))
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/output"), statement, odd_dir)


@pytest.mark.parametrize(
    ("make_writer", "statement"),
    [
        (overheat_alarm_writer, live.STREAM_OVERHEAT_ALARMS_SQL),
        (escalation_writer, live.STREAM_ERRORS_TO_MAINTENANCE_SQL),
    ],
    ids=["alarms", "escalations"],
)
def test_state_rows_persist_across_restarts(
    spark, tmp_path, pieces, odd_dir, make_writer, statement
):
    assert_matches_sql(
        run_incrementally_with_state(spark, tmp_path, pieces, make_writer),
        statement,
        odd_dir,
    )


def test_silence_alert_is_emitted_only_after_timeout(spark, tmp_path):
    sink = parquet_sink(f"{tmp_path}/alerts")

    def run_and_collect_alerts(*rows):
        run_incrementally(
            spark, tmp_path, [rows], lambda df: sink.writer(sessions.silence_alerts(df))
        )
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/alerts"), "machine_id", "last_seen_at"
        )

    timeout = 6 * HOUR
    assert (
        run_and_collect_alerts(
            make_reading(0, "gone"),
            make_reading(0, "back"),
            make_reading(timeout + 600),
        )
        == []
    )
    assert run_and_collect_alerts(
        make_reading(timeout, "back"), make_reading(timeout + 601)
    ) == [("gone", MIDNIGHT)]


def test_alarm_is_written_exactly_once_after_partial_batch_failure(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        make_reading(0, temperature=85.0),
        make_reading(700, temperature=70.0),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "replace", storage_outage)
        run_incrementally_with_state(
            spark, tmp_path, [first_batch], overheat_alarm_writer
        )

    out_of_order_batch = [
        make_reading(650, temperature=75.0),
        make_reading(2000, temperature=80.0),
    ]
    alarms_df = run_incrementally_with_state(
        spark, tmp_path, [out_of_order_batch], overheat_alarm_writer
    )
    assert collect_sorted_rows(alarms_df, "transition", "alarm_seconds") == [
        ("cleared", 650),
        ("raised", None),
    ]


def test_batch_is_appended_exactly_once_after_post_write_failure(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, f"{tmp_path}/table")
    make_writer = partial(appending_writer, table=table)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "discard_superseded", storage_outage)
        run_incrementally(spark, tmp_path, [[make_reading(0)]], make_writer)
    run_incrementally(spark, tmp_path, [[make_reading(1)]], make_writer)
    assert collect_sorted_rows(table.read(), "timestamp") == [
        (MIDNIGHT,),
        (MIDNIGHT + 1,),
    ]


def test_late_readings_fill_missing_state_without_overwriting(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/state")
    newer_batch = [make_reading(100, status="idle", temperature=NAN)]
    late_batch = [make_reading(0, status="maintenance_required", temperature=40.0)]
    run_incrementally(
        spark,
        tmp_path,
        [newer_batch, late_batch, late_batch],
        lambda df: machine_state_writer(df, table),
    )
    assert collect_sorted_rows(read_machine_state(table)) == [
        ("M-1", MIDNIGHT, MIDNIGHT + 100, "Hall", "idle", None, 40.0, None)
    ]


def test_heavy_hitters_are_detected_with_more_machines_than_counters(spark, tmp_path):
    counts = Counter({f"quiet-{i}": 1 for i in range(25_401)})
    counts |= {"flood": 13_200, "on-the-line": 800, "below": 599}
    rows = [{"machine_id": machine} for machine in counts.elements()]
    random.Random(9).shuffle(rows)
    table = VersionedTable(spark, f"{tmp_path}/list")
    batches = [rows[::2], [*rows[1::2], {}]]
    run_incrementally(
        spark, tmp_path, batches, lambda df: heavy_hitters_writer(df, table)
    )

    heavy_hitters = collect_sorted_rows(table.read())
    assert [machine for machine, *_ in heavy_hitters] == ["flood", "on-the-line"]
    for machine, estimate, total in heavy_hitters:
        assert total == 40_000 and abs(estimate - counts[machine]) <= 0.005 * total


def test_sample_log_heavy_hitters_are_within_error_bounds(spark, large_sample_dir):
    decoded_df = decoding.decode_log_records(spark, large_sample_dir).dropna(
        subset="machine_id"
    )
    counts = Counter(
        machine for (machine,) in collect_sorted_rows(decoded_df, "machine_id")
    )
    result_df = live.approx_chattiest_machines(spark, large_sample_dir)
    estimates = dict(collect_sorted_rows(result_df, "machine_id", "estimated_records"))
    for machine, count in counts.items():
        if machine in estimates:
            assert count >= 0.015 * counts.total()
            assert abs(estimates[machine] - count) <= 0.005 * counts.total()
        else:
            assert count < 0.02 * counts.total()


def test_adaptive_model_adapts_to_wear_and_repairs_and_flags_spike(spark, tmp_path):
    def make_window_reading(window_index, vibration, maintenance_date=0):
        return make_reading(
            300 * window_index,
            vibration=vibration,
            last_maintenance_date=maintenance_date,
        )

    wear_rows = [
        make_window_reading(i, 4.9 if i == 200 else 1 + i / 200) for i in range(400)
    ]
    post_repair_rows = [
        make_window_reading(i, 0.5, maintenance_date=1) for i in range(400, 450)
    ]
    make_writer = AdaptiveAnomalyModel().writer
    single_batch_df = run_incrementally_with_state(
        spark, tmp_path / "once", [wear_rows + post_repair_rows], make_writer
    )
    batches = [wear_rows[:199], wear_rows[199:] + post_repair_rows]

    assert collect_sorted_rows(single_batch_df.filter("is_alert"), "window_start") == [
        (MIDNIGHT + 300 * 200,)
    ]
    assert_same_rows(
        collect_sorted_rows(
            run_incrementally_with_state(spark, tmp_path, batches, make_writer)
        ),
        collect_sorted_rows(single_batch_df),
    )


def test_adaptive_model_treats_null_as_unchanged(spark, tmp_path):
    baseline_fields = {"vibration": 1.0, "status": "active", "last_maintenance_date": 0}
    warm_up_rows = [make_reading(300 * i, **baseline_fields) for i in range(20)]
    null_fields = {"location": None, "status": None, "last_maintenance_date": None}
    later_rows = [
        make_reading(9000, **null_fields, vibration=4.0),
        make_reading(9300, **baseline_fields | {"status": None}),
        make_reading(9301, **baseline_fields),
        make_reading(12_000, "M-2"),
    ]
    batches = [[*warm_up_rows, make_reading(8000, "M-2")], later_rows]
    scores_df = run_incrementally_with_state(
        spark, tmp_path, batches, AdaptiveAnomalyModel().writer
    )
    machine_scores_df = scores_df.filter("machine_id = 'M-1' AND score IS NOT NULL")
    assert collect_sorted_rows(
        machine_scores_df, "window_start", "location", "status", "is_alert"
    )[-2:] == [
        (MIDNIGHT + 9000, "Hall", "active", True),
        (MIDNIGHT + 9300, "Hall", "active", False),
    ]


def test_adaptive_model_scores_most_windows_with_low_alert_rate(
    spark, large_sample_dir
):
    windows_df = live.stream_adaptive_anomaly_model(spark, large_sample_dir)
    scored_df = windows_df.dropna(subset="score")
    assert scored_df.count() > 0.6 * windows_df.count()
    assert scored_df.filter("is_alert").count() < 0.1 * scored_df.count()


def test_alarm_batches_leave_no_temp_files(spark, tmp_path):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.rglob("*"))
    batches = [
        [make_reading(HOUR * hour, temperature=(90.0, 60.0)[hour % 2])]
        for hour in range(4)
    ]
    assert (
        run_incrementally_with_state(
            spark, tmp_path, batches, overheat_alarm_writer
        ).count()
        == 3
    )
    assert set(shared_dir.rglob("*")) <= paths_before
