"""Tests for the streaming processor across micro-batches, restarts and failures."""

import logging
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import col, raise_error

from floorpulse.schema import DELIVERY_SCHEMA, LOG_SCHEMA
from floorpulse.sources.logs import FileLog
from floorpulse.sources.sinks import Sink, parquet_sink
from floorpulse.sources.tables import stream_parquet
from floorpulse.streaming.bridge import Bridge
from floorpulse.streaming.chains import bridge_and_process, run_scheduled_job
from floorpulse.streaming.processor import Processor, RunSummary
from tests.builders import (
    MIDNIGHT,
    make_delivery,
    append_parquet_file,
    append_log_records,
    make_log_record,
    make_reading,
)
from tests.comparing import collect_sorted_rows


class FailingSink(Sink):
    def writer(self, df):
        def fail(_batch_df, _batch_id):
            raise OSError("the warehouse is down")

        return df.writeStream.foreachBatch(fail)


@pytest.fixture
def processor(tmp_path):
    sink = parquet_sink(f"{tmp_path}/metrics")
    return Processor(
        FileLog(f"{tmp_path}/log"), f"{tmp_path}/checkpoint", sink, start="earliest"
    )


def feed(spark, processor, *values, **metadata):
    append_log_records(processor.log.path, values, **metadata)
    return processor.run(spark)


def windows(spark, processor, *columns):
    """Return each written window's start (in seconds since midnight) and the given columns."""
    metrics = spark.read.parquet(processor.metrics_sink.options["path"])
    rows = collect_sorted_rows(metrics, "window_start", *(columns or ["record_count"]))
    return [(start - MIDNIGHT, *values) for start, *values in rows]


def test_open_windows_survive_restarts_and_closed_windows_are_written_once(
    spark, processor
):
    assert feed(
        spark, processor, make_reading(0), make_reading(300), make_reading(899)
    ) == RunSummary(3, 0, 0)
    assert feed(
        spark, processor, make_reading(299), make_reading(900), "junk"
    ) == RunSummary(3, 1, 2)
    late_reading = make_reading(1)
    assert feed(
        spark, processor, late_reading, make_reading(301), make_reading(1200)
    ) == RunSummary(3, 1, 2)
    assert processor.run(spark) == RunSummary()
    assert windows(spark, processor) == [(0, 2), (300, 2)]


@pytest.mark.parametrize(("strict_late", "count"), [(False, 2), (True, 1)])
def test_late_reading_in_window_closing_batch_counts_unless_strict(
    spark, processor, strict_late, count
):
    rate_limited_log = FileLog(processor.log.path, {"maxFilesPerTrigger": "1"})
    processor = replace(processor, log=rate_limited_log, strict_late=strict_late)
    append_log_records(processor.log.path, [make_reading(0), make_reading(3600)])
    feed(spark, processor, make_reading(10))
    assert windows(spark, processor) == [(0, count)]


def test_start_latest_skips_history_and_checkpoint_takes_precedence_on_restart(
    spark, processor
):
    history = [make_reading(0), make_reading(90_000)]
    feed(spark, replace(processor, start="latest"), *history)
    append_log_records(processor.log.path, [make_reading(310)], partition=5)
    feed(
        spark,
        replace(processor, start="earliest"),
        make_reading(300),
        make_reading(1200),
    )
    assert windows(spark, processor) == [(300, 2)]


def test_start_latest_reads_new_file_with_lower_offsets(spark, processor):
    processor = replace(
        processor, log=FileLog(f"{processor.log.path} 100%"), start="latest"
    )
    append_parquet_file(
        processor.log.path, [make_log_record(50, make_reading(0))], LOG_SCHEMA
    )
    processor.run(spark)
    feed(spark, processor, make_reading(300), make_reading(1200))
    assert windows(spark, processor) == [(300, 1)]


def test_start_latest_does_not_embed_old_file_names_in_plan(spark, processor):
    for second in range(20):
        append_log_records(processor.log.path, [make_reading(second)])
    files = sorted(Path(processor.log.path).glob("*.parquet"))
    files[0].write_text("corrupted for the test, so that reading it would fail")
    os.utime(files[0], (0, files[0].stat().st_mtime - 7200))
    processor = replace(processor, start="latest")
    assert processor.run(spark).records_read == 0
    records = processor.log.stream(
        spark, processor.topic, "latest", processor.checkpoint
    )
    plan = records._jdf.queryExecution().analyzed().toString()
    assert not any(file.name in plan for file in files)


def test_explicit_offsets_and_topic(spark, processor):
    append_log_records(
        processor.log.path,
        [make_reading(0), make_reading(300), make_reading(1200)],
        topic="other",
    )
    feed(spark, replace(processor, topic="other", start={0: 1}), make_reading(0))
    assert windows(spark, processor) == [(300, 1)]


@pytest.mark.parametrize(("skip_missing", "mean"), [(False, 30.0), (True, 60.0)])
def test_missing_measurement_counts_as_zero_unless_skipped(
    spark, processor, skip_missing, mean
):
    processor = replace(processor, skip_missing=skip_missing)
    feed(
        spark,
        processor,
        make_reading(0, temperature=60),
        make_reading(1),
        make_reading(900),
    )
    assert windows(spark, processor, "avg_temperature") == [(0, mean)]


def test_redelivery_is_deduplicated_after_restart(spark, processor):
    processor = replace(processor, deduplicate=True)
    feed(
        spark, processor, make_reading(0, record_id="a"), make_reading(0, temperature=0)
    )
    feed(spark, processor, make_reading(0, record_id="b"), make_reading(900))
    assert windows(spark, processor) == [(0, 2)]


def test_future_timestamps_are_quarantined_without_advancing_watermark(
    spark, processor, tmp_path
):
    quarantine_path = f"{tmp_path}/ahead"
    processor = replace(
        processor, max_lead_seconds=60, ahead_sink=parquet_sink(quarantine_path)
    )
    feed(
        spark,
        processor,
        make_reading(60),
        make_reading(61, "M-2"),
        make_reading(90_000, "M-3"),
    )
    feed(spark, processor, make_reading(70), make_reading(900), at=MIDNIGHT + 900)
    assert windows(spark, processor) == [(0, 2)]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path), "machine_id") == [
        ("M-2",),
        ("M-3",),
    ]


def test_preview_shows_schema_and_three_untruncated_rows(
    spark, processor, capsys, caplog
):
    description = "long " * 50
    with caplog.at_level(logging.INFO, "floorpulse"):
        feed(
            spark,
            replace(processor, metrics_sink=None, preview=True),
            *[
                make_reading(second, error_description=description)
                for second in range(5)
            ],
        )
    assert capsys.readouterr().out.count(description) == 3
    assert "gps_coordinates: map" in caplog.text
    assert spark.table("machine_data").isStreaming


def test_sink_failure_stops_all_queries_and_rerun_recovers(spark, processor, tmp_path):
    processor = replace(processor, readings_sink=parquet_sink(f"{tmp_path}/cleaned"))
    append_log_records(processor.log.path, [make_reading(0), make_reading(900)])
    with pytest.raises(StreamingQueryException, match="the warehouse is down"):
        replace(processor, metrics_sink=FailingSink("broken")).run(
            spark, continuous=True
        )
    assert spark.streams.active == []

    processor.run(spark)
    assert windows(spark, processor) == [(0, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/cleaned"), "log_offset"
    ) == [(0,), (1,)]


def test_continuous_pipeline_emits_windows_and_stops_all_queries_on_failure(
    spark, processor, tmp_path
):
    class FailingOnFirstWindow(Sink):
        def writer(self, df):
            return super().writer(df.select(raise_error(col("machine_id"))))

    deliveries = [
        make_delivery(1, make_reading(0, "M-42")),
        make_delivery(2, make_reading(900)),
    ]
    append_parquet_file(tmp_path / "in", deliveries, DELIVERY_SCHEMA)
    source = stream_parquet(spark, f"{tmp_path}/in", DELIVERY_SCHEMA)
    bridge = Bridge(source, processor.log, Sink("noop"), f"{tmp_path}/bridge")
    processor = replace(processor, metrics_sink=FailingOnFirstWindow("noop"))
    with pytest.raises(StreamingQueryException, match="M-42"):
        bridge_and_process(
            spark, bridge, replace(processor, write_every="1 second"), True
        )
    assert spark.streams.active == []


def test_monitor_failure_prevents_processing(spark, processor, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_scheduled_job(spark, processor)
    assert not (tmp_path / "checkpoint").exists()


@pytest.mark.parametrize(
    "options",
    [
        {"metrics_sink": None},
        {"strict_late": True, "deduplicate": True},
        {"max_lead_seconds": 0},
    ],
)
def test_rejects_conflicting_options(processor, options):
    with pytest.raises(ValueError):
        replace(processor, **options)
