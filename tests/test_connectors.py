"""Test the options and columns that the jobs exchange with the Kafka and BigQuery connectors.

All addresses, table names and credentials here are fake.
"""

import json
from dataclasses import replace

import pytest

from floorpulse.jobs.monitor import monitor_log
from floorpulse.operators.decode import encode
from floorpulse.schema import DELIVERY_SCHEMA
from floorpulse.sources.logs import open_log
from floorpulse.sources.sinks import Sink, open_sink
from floorpulse.sources.tables import stream_parquet
from floorpulse.streaming.bridge import Bridge
from floorpulse.streaming.lifecycle import StreamGroup
from floorpulse.streaming.processor import Processor
from tests import stand_ins
from tests.builders import (
    make_delivery,
    append_parquet_file,
    make_reading,
    make_readings_df,
)
from tests.stand_ins import read_captured


@pytest.fixture(scope="module", autouse=True)
def connectors(spark):
    spark.dataSource.register(stand_ins.FakeKafkaDataSource)
    spark.dataSource.register(stand_ins.FakeBigQueryDataSource)


@pytest.fixture
def kafka(tmp_path):
    values = [
        make_reading(0, temperature=40),
        make_reading(1, temperature=60),
        make_reading(900),
    ]
    (tmp_path / "values").write_text("\n".join(map(json.dumps, values)))
    log = open_log(
        "kafka://one.invalid:9092,two.invalid:9092", {"folder": str(tmp_path)}
    )
    assert log.format == "kafka"
    return replace(log, format=stand_ins.FakeKafkaDataSource.name())


def test_continuous_job_streams_from_kafka_to_bigquery(spark, kafka, tmp_path):
    options = {"folder": str(tmp_path), "credentialsFile": "/keys/made-up.json"}
    sink = open_sink("bigquery://plant.telemetry.metrics", "staging", options)
    processor = Processor(
        kafka, f"{tmp_path}/checkpoint", sink, start={3: 0}, write_every="0 seconds"
    )
    with StreamGroup(spark, continuous=True) as group:
        processor.start_in(group)
        group.queries["metrics"].processAllAvailable()

    [window] = read_captured(tmp_path, "rows")
    assert (window["avg_temperature"], window["record_count"]) == (50.0, 2)
    read_options = read_captured(tmp_path, "read-options")[0]
    write_options = read_captured(tmp_path, "write-options")[0]
    assert (
        read_options["kafka.bootstrap.servers"] == "one.invalid:9092,two.invalid:9092"
    )
    assert read_options["subscribe"] == "machine-data"
    assert json.loads(read_options["startingoffsets"]) == {"machine-data": {"3": 0}}
    assert (write_options["table"], write_options["temporarygcsbucket"]) == (
        "plant.telemetry.metrics",
        "staging",
    )
    assert write_options["credentialsfile"] == "/keys/made-up.json"


def test_monitor_reads_kafka_in_batch_mode(spark, kafka):
    report = monitor_log(spark, kafka)
    assert (report.partition_count, report.end_offset_total) == (1, 3)
    assert json.loads(report.first_message) == make_reading(900)


def test_monitor_scans_full_log_only_once(spark, kafka, tmp_path):
    (tmp_path / "values").write_text("\n".join(map(str, range(1000))))
    assert monitor_log(spark, kafka).first_message == "999"
    *tail_fetch_sizes, full_scan_size = sorted(read_captured(tmp_path, "fetched"))
    assert full_scan_size == 1000 and set(tail_fetch_sizes) == {60}


def test_monitor_fetches_latest_records_only_once(spark, kafka, tmp_path):
    (tmp_path / "values").write_text("\n".join(map(str, range(100))))
    assert len(monitor_log(spark, kafka).sample) == 30
    assert sorted(read_captured(tmp_path, "fetched")) == [60, 100]


def test_messages_are_written_to_kafka_without_key(spark, kafka, tmp_path):
    append_parquet_file(
        tmp_path / "landing",
        [make_delivery(1, make_reading(0, "bridged"))],
        DELIVERY_SCHEMA,
    )
    source = stream_parquet(spark, f"{tmp_path}/landing", DELIVERY_SCHEMA)
    Bridge(source, kafka, Sink("noop"), f"{tmp_path}/checkpoint").run()
    kafka.append(encode(make_readings_df(spark, [make_reading(0, "republished")])))

    sent_records = read_captured(tmp_path, "rows")
    assert [list(record) for record in sent_records] == [["topic", "value"]] * 2
    assert {json.loads(row["value"])["machine_id"] for row in sent_records} == {
        "bridged",
        "republished",
    }


def test_repr_omits_connector_options():
    assert "hidden" not in repr(
        open_log("kafka://host.invalid", {"password": "hidden"})
    )
    assert "hidden" not in repr(
        open_sink("bigquery://a.b.c", "staging", {"credentials": "hidden"})
    )


def test_bigquery_sink_requires_staging_bucket():
    with pytest.raises(ValueError, match="staging bucket"):
        open_sink("bigquery://a.b.c")
