"""Check that table maintenance jobs are idempotent and lose no data on failure."""

from contextlib import suppress
from datetime import date
from itertools import product

import pytest

from floorpulse.functions.epochs import DAY
from floorpulse.jobs.archive import (
    KeyedArchive,
    open_archive_table,
    compact_partitions,
    expire_partitions,
)
from floorpulse.jobs.catch_up import catch_up
from floorpulse.jobs.location_history import LocationHistory
from floorpulse.jobs.metrics_table import MetricsTable, open_window_table
from floorpulse.operators.decode import decode
from floorpulse.operators.metrics import window_metrics
from floorpulse.operators.positions import (
    MAX_PARTITION_PREDICATES,
    filter_from_positions,
    create_positions_df,
    filter_before_positions,
)
from floorpulse.schema import READING_FIELDS
from floorpulse.sources.versioned import UNDATED_PARTITION, VersionedTable
from tests.builders import (
    MIDNIGHT,
    make_reading,
    make_readings_df,
    make_records_df,
    storage_outage,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_backfill_overwrites_only_affected_partitions(spark, tmp_path):
    table = MetricsTable(spark, str(tmp_path), window_seconds=60, keys=["status"])
    table.backfill(make_readings_df(spark, [make_reading(0), make_reading(DAY)]))
    for _ in range(2):
        table.backfill(
            make_readings_df(spark, [make_reading(DAY + 60, status="idle")] * 2)
        )
    assert collect_sorted_rows(
        table.read(), "window_start", "status", "record_count"
    ) == [
        (MIDNIGHT, None, 1),
        (MIDNIGHT + DAY + 60, "idle", 2),
    ]


def test_late_records_are_counted_once_despite_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    archived_row = make_reading(0, temperature=30.0, record_id="old")
    archive_df = make_readings_df(spark, [archived_row, archived_row])
    late_df = make_records_df(
        spark,
        [archived_row, make_reading(1, temperature=60), make_reading(DAY), "junk"],
    )
    table = MetricsTable(spark, str(tmp_path))
    table.backfill(archive_df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table.windows, "replace_days", storage_outage)
        table.merge_late(late_df, archive_df)
    for _ in range(2):
        table.merge_late(late_df, archive_df)
        merged_rows = collect_sorted_rows(
            table.read(), "avg_temperature", "record_count", "added_records"
        )
        assert merged_rows == [(0.0, 1, 1), (40.0, 3, 1)]


@pytest.mark.parametrize("clearing_fails", [False, True])
def test_late_records_are_merged_again_after_backfill_rerun(
    spark, tmp_path, monkeypatch, clearing_fails
):
    archive_df = make_readings_df(
        spark, [make_reading(0, record_id="old"), make_reading(600, None)]
    )
    late_df = make_records_df(
        spark, [make_reading(1), make_reading(601, None), make_reading(DAY)]
    )
    table = MetricsTable(spark, str(tmp_path))
    for _ in range(2):
        with monkeypatch.context() as patch, suppress(OSError):
            if clearing_fails:
                patch.setattr(VersionedTable, "drop_days", storage_outage)
            table.backfill(archive_df)
        table.merge_late(late_df, archive_df)
        assert collect_sorted_rows(table.read(), "record_count", "added_records") == [
            (1, 1),
            (2, 1),
            (2, 1),
        ]


def test_merge_late_reads_only_affected_partitions(spark, tmp_path):
    archive_df = make_readings_df(spark, [make_reading(0)])
    late_df = make_records_df(spark, [make_reading(1), make_reading(DAY)])
    table = MetricsTable(spark, str(tmp_path))
    table.backfill(archive_df)
    table.merge_late(late_df.filter("log_offset = 0"), archive_df)
    for file in tmp_path.rglob("*=2025-03-05/*.parquet"):
        file.write_text("corrupted for the test")
    table.merge_late(late_df.filter("log_offset = 1"), archive_df)
    assert collect_sorted_rows(table.windows.read(["2025-03-06"]), "added_records") == [
        (1,)
    ]


def test_merge_log_upserts_by_id_and_tolerates_failure_and_replay(
    spark, tmp_path, monkeypatch
):
    def make_version(record_id, arrival_time, status):
        return {
            "record_id": record_id,
            "processing_timestamp": arrival_time,
            "status": status,
        }

    archive_rows = [
        make_version("a", 0, "wrong"),
        make_version("b", 9, "kept"),
        make_version(None, 0, "no id"),
    ]
    log_rows = [
        make_version("a", DAY, "fixed"),
        make_version("b", 9, "tie"),
        make_version("c", None, "new"),
        "junk",
    ]
    table = KeyedArchive(spark, str(tmp_path))
    table.store(make_readings_df(spark, archive_rows))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table.readings, "replace_days", storage_outage)
        table.merge_log(make_records_df(spark, log_rows))
    assert collect_sorted_rows(table.readings.read(), "record_id", "status") == [
        ("a", "wrong"),
        ("b", "kept"),
    ]

    for _ in range(2):
        table.merge_log(make_records_df(spark, log_rows))
        merged_rows = collect_sorted_rows(
            table.readings.read(), "record_id", "status", "log_versions"
        )
        assert merged_rows == [("a", "fixed", 1), ("b", "kept", 1), ("c", "new", 1)]
        assert table.without_id.read().count() == 2
    assert set(READING_FIELDS) < set(table.readings.read().columns)


@pytest.mark.parametrize("n_archived, n_logged", [(8, 8), (0, 8), (2, 8), (8, 0)])
def test_merge_with_store_first_matches_separate_store_and_merge(
    spark, tmp_path, n_archived, n_logged
):
    def make_versions(record_ids, arrival_times):
        return [
            {"record_id": record_id, "processing_timestamp": ts}
            for record_id, ts in zip(record_ids, arrival_times)
        ]

    archive_rows = make_versions(
        [None, None, "", *"aabcc"], [0, 0, -1, 0, DAY, None, 2 * DAY, 2 * DAY]
    )
    log_rows = make_versions(
        [None, None, "", *"aabdd"], [0, 0, None, 3 * DAY, 3 * DAY, 4 * DAY, 0, 0]
    )
    readings_df = make_readings_df(spark, archive_rows[:n_archived])
    records_df = make_records_df(spark, log_rows[:n_logged])
    one_call_table, two_call_table = (
        KeyedArchive(spark, f"{tmp_path}/{name}") for name in ("one", "two")
    )
    one_call_table.merge_log(records_df, store_first=readings_df)
    two_call_table.store(readings_df)
    two_call_table.merge_log(records_df)

    assert (
        one_call_table.readings.read().schema == two_call_table.readings.read().schema
    )
    assert collect_sorted_rows(one_call_table.readings.read()) == collect_sorted_rows(
        two_call_table.readings.read()
    )
    assert collect_sorted_rows(one_call_table.without_id.read()) == collect_sorted_rows(
        two_call_table.without_id.read()
    )


def test_failed_first_merge_preserves_stored_archive(spark, tmp_path, monkeypatch):
    table = KeyedArchive(spark, str(tmp_path))
    records_df = make_records_df(
        spark, [{"record_id": record_id} for record_id in "ab"]
    )
    monkeypatch.setattr(table.readings, "replace_days", storage_outage)
    with pytest.raises(OSError):
        table.merge_log(
            records_df, store_first=make_readings_df(spark, [{"record_id": "a"}] * 2)
        )
    stored_df = table.readings.read()
    assert stored_df.columns == [
        *READING_FIELDS,
        "from_log",
        "archive_versions",
        "log_versions",
    ]
    assert collect_sorted_rows(stored_df, "record_id", *stored_df.columns[-3:]) == [
        ("a", False, 2, 0)
    ]


def test_expiry_and_compaction_keep_unexpired_rows_in_fewer_files(spark, tmp_path):
    table = open_archive_table(spark, str(tmp_path))
    arrival_times = [MIDNIGHT - 1, MIDNIGHT, MIDNIGHT, None]
    for _ in range(3):
        table.append(
            make_readings_df(
                spark, [{"processing_timestamp": ts} for ts in arrival_times]
            )
        )

    assert expire_partitions(table, date(2025, 3, 5)) == ["2025-03-04"]
    assert sorted(compact_partitions(table)) == ["2025-03-05", UNDATED_PARTITION]
    assert [file_count for file_count, _ in table.footprint().values()] == [1, 1]
    assert (expire_partitions(table, date(2025, 3, 5)), compact_partitions(table)) == (
        [],
        [],
    )
    assert (
        collect_sorted_rows(table.read(), "processing_timestamp")
        == [(MIDNIGHT,)] * 6 + [(None,)] * 3
    )


def test_positions_are_committed_only_after_metrics_are_written(
    spark, tmp_path, monkeypatch
):
    records_df = make_records_df(
        spark, [make_reading(0), make_reading(1), make_reading(2)]
    )
    metrics_table = VersionedTable(spark, f"{tmp_path}/metrics")
    positions_table = VersionedTable(spark, f"{tmp_path}/positions")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(metrics_table, "replace", storage_outage)
        catch_up(records_df, {0: 1, 4: 17}, metrics_table, positions_table)
    assert not positions_table.exists()

    catch_up(records_df, {0: 1, 4: 17}, metrics_table, positions_table)
    assert collect_sorted_rows(metrics_table.read(), "record_count") == [(2,)]
    assert collect_sorted_rows(positions_table.read()) == [(0, 3), (4, 17)]


def test_incremental_catch_up_matches_full_run_despite_failed_position_commit(
    spark, tmp_path, monkeypatch
):
    readings = [
        make_reading(second, temperature=second % 7)
        for second in (0, 300, 301, 302, DAY)
    ]
    records_df = make_records_df(spark, readings)
    metrics_table = open_window_table(spark, f"{tmp_path}/metrics")
    positions_table = VersionedTable(spark, f"{tmp_path}/positions")
    catch_up(records_df.filter("log_offset < 2"), {}, metrics_table, positions_table)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(positions_table, "replace", storage_outage)
        catch_up(
            records_df.filter("log_offset < 3"),
            positions_table.read(),
            metrics_table,
            positions_table,
        )
    for _ in range(2):
        catch_up(records_df, positions_table.read(), metrics_table, positions_table)
        assert_same_rows(
            collect_sorted_rows(metrics_table.read()),
            collect_sorted_rows(window_metrics(decode(records_df))),
        )
        assert collect_sorted_rows(positions_table.read()) == [(0, 5)]


@pytest.mark.parametrize(
    "listed", [0, MAX_PARTITION_PREDICATES, MAX_PARTITION_PREDICATES + 1]
)
def test_position_filters_split_log_regardless_of_partition_count(spark, listed):
    partition_offsets = list(product(range(listed + 2), range(4)))
    records_df = spark.createDataFrame(
        partition_offsets, ["log_partition", "log_offset"]
    )
    start_offsets = {partition: partition % 6 for partition in range(listed)}
    consumed = [
        (partition, offset)
        for partition, offset in partition_offsets
        if offset < start_offsets.get(partition, 0)
    ]
    positions_df = create_positions_df(spark, start_offsets)
    assert (
        collect_sorted_rows(filter_before_positions(records_df, positions_df))
        == consumed
    )
    assert collect_sorted_rows(
        filter_from_positions(records_df, positions_df)
    ) == sorted(set(partition_offsets) - set(consumed))


def test_late_reading_splits_location_history_interval(spark, tmp_path):
    history = LocationHistory(spark, str(tmp_path))
    history.load(
        make_readings_df(
            spark, [make_reading(second) for second in (0, 10, 30, 3 * DAY)]
        )
    )
    for _ in range(2):
        history.load(make_readings_df(spark, [make_reading(20, location="Yard")]))
        assert collect_sorted_rows(history.read().drop("machine_id")) == [
            (1, "Hall", MIDNIGHT, MIDNIGHT + 20, False),
            (2, "Yard", MIDNIGHT + 20, MIDNIGHT + 30, False),
            (3, "Hall", MIDNIGHT + 30, None, True),
        ]
