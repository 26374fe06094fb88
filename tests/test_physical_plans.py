"""Tests for physical plan properties that determine query performance on large tables."""

import random
import re

import pytest

from floorpulse.functions.epochs import DAY
from floorpulse.jobs.archive import KeyedArchive
from floorpulse.operators.positions import filter_from_positions, create_positions_df
from floorpulse.operators.quality import deduplicate_readings
from floorpulse.plans.catalog import named_queries
from floorpulse.plans.inputs import read_archive, read_topic_records
from floorpulse.session import overridden
from tests.builders import (
    make_log_record,
    make_readings_df,
    make_records_df,
    write_tables,
)

SEQUENCE_QUERIES = [
    "rolling_temperature_anomalies",
    "smooth_vibration",
    "resample_temperature",
    "vibration_pattern_search",
    "conditions_before_errors",
    "maintenance_effect",
    "daily_location_energy",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Yield a function returning the untruncated physical plan of a DataFrame or named query."""

    def explain(query):
        df = (
            named_queries()[query](spark, sample_dir)
            if isinstance(query, str)
            else query
        )
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with overridden(spark, settings):
        yield explain


def test_window_metrics_push_down_topic_filter_prune_columns_and_shuffle_once(plan_of):
    plan = plan_of("machine_window_metrics")
    assert "EqualTo(topic,machine-data)" in plan
    assert "ReadSchema: struct<topic:string,log_value:binary>" in plan
    assert plan.count("Exchange") == 1 and "partial_avg" in plan
    assert plan.count("cast(log_value") == 1 and "gps_coordinates" not in plan


def test_large_file_is_not_shuffled_for_parsing(spark, tmp_path, plan_of):
    write_tables(
        tmp_path, log_records=[make_log_record(0, random.Random(0).randbytes(2**21))]
    )
    assert "Exchange" not in plan_of(read_topic_records(spark, str(tmp_path)))


def test_start_offsets_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    unread = filter_from_positions(
        read_topic_records(spark, sample_dir), create_positions_df(spark, {2: 17})
    )
    assert "And(EqualTo(log_partition,2),GreaterThanOrEqual(log_offset,17))" in plan_of(
        unread
    )
    many_positions = create_positions_df(spark, dict.fromkeys(range(1000), 17))
    unread = filter_from_positions(
        read_topic_records(spark, sample_dir), many_positions
    )
    assert "GreaterThanOrEqual(log_offset,17)" in plan_of(unread)


def test_first_decodable_record_bounds_every_payload_scan_by_offset(
    spark, plan_of, monkeypatch
):
    df_class = type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: df.explain() or original_collect(df)
    )
    scans = re.findall("FileScan.*log_value.*", plan_of("first_decodable_record"))
    assert len(scans) > 1 and all("LessThan(log_offset" in scan for scan in scans)


def test_deduplication_shuffles_full_rows_only_once(spark, sample_dir, plan_of):
    plan = plan_of(deduplicate_readings(read_archive(spark, sample_dir)))
    assert len(re.findall("WindowGroupLimit.*Partial", plan)) == 1
    assert not re.search("(Exchange|Aggregate|Sort).*error_description", plan)
    assert plan.count("sha2") == 2


def test_merge_aggregates_only_readings_with_conflicting_ids(
    spark, tmp_path, plan_of, monkeypatch
):
    table = KeyedArchive(spark, str(tmp_path))
    table.store(
        make_readings_df(spark, [{"record_id": record_id} for record_id in "abcdef"])
    )
    written = []
    monkeypatch.setattr(
        table.readings, "replace_days", lambda df, days: written.append(df)
    )
    table.merge_log(make_records_df(spark, [{"record_id": "a"}]))
    conflict_plan, passthrough_plan = plan_of(written[0]).split("BroadcastHashJoin")
    assert "FileScan" not in conflict_plan
    assert "FileScan" in passthrough_plan and not re.search(
        "Aggregate|hashpartitioning", passthrough_plan
    )


def test_merge_into_new_archive_scans_only_partitions_with_incoming_ids(
    spark, tmp_path, monkeypatch
):
    archived = [
        {"record_id": str(day), "processing_timestamp": day * DAY} for day in range(3)
    ]
    incoming = [make_log_record(0, {"record_id": "1", "processing_timestamp": 9 * DAY})]
    write_tables(tmp_path, sensor_readings=archived, log_records=incoming)
    df_class, input_files = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: input_files.extend(df.inputFiles()) or original_checkpoint(df),
    )
    assert named_queries()["merge_log_into_archive"](spark, str(tmp_path)).count() == 3
    assert set(re.findall("table_day=([^/]+)", " ".join(input_files))) == {"1970-01-02"}


def test_consumer_lag_history_scans_log_once(spark, plan_of, monkeypatch):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    assert (
        len(re.findall("FileScan.*log_records", plan_of("consumer_lag_history"))) == 1
    )


@pytest.mark.parametrize("name", SEQUENCE_QUERIES)
def test_machine_history_is_not_shuffled_into_single_partition(plan_of, name):
    plan = plan_of(name)
    assert not re.search(r"hashpartitioning\((machine_id|location)#\d+, \d+\)", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "sample_readings_per_machine",
        "sensor_distribution_drift",
        "ingest_delay_by_machine",
    ],
)
def test_reused_input_is_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["hottest_machines_daily", "sample_readings_per_machine"]
)
def test_rank_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))
