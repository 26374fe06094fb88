"""Test the CLI, both in the shared Spark session and as a subprocess."""

import shlex
import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest

from floorpulse import cli
from floorpulse.functions.epochs import DAY
from floorpulse.jobs.archive import open_archive_table
from floorpulse.jobs.metrics_table import MetricsTable
from floorpulse.plans.catalog import named_queries
from floorpulse.schema import DELIVERY_SCHEMA
from tests.builders import (
    MIDNIGHT,
    make_delivery,
    append_parquet_file,
    append_log_records,
    make_reading,
)
from tests.comparing import collect_sorted_rows

PROJECT_ROOT = Path(__file__).parents[1]


def run(spark, command):
    options = cli.parse_args(shlex.split(command))
    options.run(spark, options)


def test_bridge_then_scheduled_processing(spark, tmp_path):
    rows = [
        make_delivery(1, make_reading(0)),
        make_delivery(2, "[]"),
        make_delivery(3, make_reading(120)),
    ]
    append_parquet_file(tmp_path / "landing", rows, DELIVERY_SCHEMA)
    common_args = f"--log {tmp_path}/log --checkpoint {tmp_path}/checkpoint"
    run(
        spark,
        f"bridge {common_args} --deliveries {tmp_path}/landing --rejects {tmp_path}/rejects",
    )
    run(
        spark,
        f"process {common_args} --metrics {tmp_path}/metrics --monitor-first --start earliest"
        " --window-seconds 60 --lateness-seconds 60",
    )
    metrics_df = spark.read.parquet(f"{tmp_path}/metrics")
    assert collect_sorted_rows(metrics_df, "window_end", "record_count") == [
        (MIDNIGHT + 60, 1)
    ]


def test_republish_and_backfill(spark, tmp_path):
    append_parquet_file(tmp_path / "readings", [make_reading(0), make_reading(1)])
    for _ in range(2):
        run(spark, f"republish --readings {tmp_path}/readings --log {tmp_path}/log")
        run(
            spark, f"backfill --readings {tmp_path}/readings --table {tmp_path}/metrics"
        )
    assert (
        len(
            set(
                collect_sorted_rows(spark.read.parquet(f"{tmp_path}/log"), "log_offset")
            )
        )
        == 4
    )
    assert collect_sorted_rows(
        MetricsTable(spark, f"{tmp_path}/metrics").read(), "record_count"
    ) == [(2,)]


def test_archive_then_apply_retention_then_backfill(spark, tmp_path):
    table_path = f"{tmp_path}/archive"
    retention_command = f"tidy-archive --table {table_path} --keep-from 2025-03-06"
    with pytest.raises(FileNotFoundError):
        run(spark, retention_command)
    for offset_seconds in (0, DAY):
        append_log_records(
            tmp_path / "log",
            [
                make_reading(
                    offset_seconds, processing_timestamp=MIDNIGHT + offset_seconds
                )
            ],
        )
        run(
            spark,
            f"archive --log {tmp_path}/log --table {table_path} --checkpoint {tmp_path}/progress",
        )
    assert open_archive_table(spark, table_path).read().count() == 2

    run(spark, retention_command)
    run(spark, f"backfill --readings {table_path} --table {tmp_path}/metrics")
    metrics_df = MetricsTable(spark, f"{tmp_path}/metrics").read()
    assert collect_sorted_rows(metrics_df, "window_start") == [(MIDNIGHT + DAY,)]


def test_help_and_docs_list_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["query", "--help"])
    for text in (
        capsys.readouterr().out,
        (PROJECT_ROOT / "docs" / "queries.md").read_text(),
    ):
        assert [name for name in named_queries() if name not in text] == []


def test_query_runs_by_name(spark, odd_dir, tmp_path):
    run(spark, f"query sample_log_tail --data-dir {odd_dir} --output {tmp_path}/sample")
    assert spark.read.parquet(f"{tmp_path}/sample").count() == 30


@pytest.mark.parametrize(
    "line",
    [
        "",
        "query unknown --data-dir x",
        "monitor --log x --log-option novalue",
        "process --log x --checkpoint y --start yesterday",
        "process --log x --checkpoint y --start 17",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit):
        cli.parse_args(shlex.split(line))


@pytest.mark.parametrize("stop", [signal.SIGINT, signal.SIGTERM])
def test_continuous_job_shuts_down_gracefully_on_signal(tmp_path, stop):
    append_log_records(tmp_path / "log", [make_reading(0)])
    command = (
        "-m floorpulse --master local[2] --conf spark.sql.shuffle.partitions=2"
        " --conf spark.driver.host=127.0.0.1 --conf spark.driver.bindAddress=127.0.0.1"
        f" process --continuous --start earliest --log {tmp_path}/log"
        f" --checkpoint {tmp_path}/checkpoint --metrics {tmp_path}/metrics"
    )
    first_commit = tmp_path / "checkpoint" / "metrics" / "commits" / "0"
    with (tmp_path / "output").open("w") as stderr_file:
        process = subprocess.Popen(
            [sys.executable, *shlex.split(command)],
            cwd=PROJECT_ROOT,
            stderr=stderr_file,
        )
    try:
        deadline = time.monotonic() + 180
        while not first_commit.exists():
            assert process.poll() is None and time.monotonic() < deadline
            time.sleep(0.1)
        process.send_signal(stop)
        assert process.wait(60) == 0
    finally:
        process.kill()
    stderr = (tmp_path / "output").read_text()
    assert "Stopped on request" in stderr and "Traceback" not in stderr
