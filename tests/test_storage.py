"""Tests for shared storage, session configuration, and atomic table commits."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col, date_from_unix_date

from floorpulse.session import get_fixed_partition_count, overridden
from floorpulse.sources.storage import Folder, get_shared_folder, materialize_parquet
from floorpulse.sources.versioned import UNDATED_PARTITION, VersionedTable
from tests.comparing import collect_sorted_rows


def make_fake_cluster_session(conf, checkpoint_dirs):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def make_daily_df(spark, *rows):
    return spark.createDataFrame(rows, "day int, value string")


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), date_from_unix_date("day"))
    table.append(make_daily_df(spark, (0, "a"), (1, "b"), (None, "c")), {"job": 7})
    return table


def test_shared_folder_on_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert (
        [get_shared_folder(configured_session)] == checkpoint_dirs == ["hdfs:///shared"]
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}, checkpoint_dirs))


def test_overridden_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "floorpulse.unset": "x"}
    with pytest.raises(KeyError), overridden(spark, overrides):
        raise KeyError(spark.conf.get("floorpulse.unset"))
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_local_partition_count_defaults_to_core_count_unless_configured(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    assert get_fixed_partition_count(session) == spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", "200")
    assert get_fixed_partition_count(session) == 200


def test_existing_paths_are_not_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        materialize_parquet(spark.range(1), str(tmp_path))
    assert folder.read_text("note") == "first"


def test_replace_days_preserves_other_partitions_and_earlier_snapshots(spark, table):
    snapshot_df = table.read()
    table.replace_days(make_daily_df(spark, (1, "new")), days=["1970-01-01"])
    assert table.days() == ["1970-01-02", UNDATED_PARTITION]
    assert collect_sorted_rows(table.read(), "value") == [("c",), ("new",)]
    assert collect_sorted_rows(snapshot_df, "value") == [("a",), ("b",), ("c",)]


def test_failed_write_leaves_rows_and_progress_unchanged(table):
    failing_df = table.read().filter(
        assert_true(col("value") != "b", "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, {"job": 8})
    assert (table.read().count(), table.progress("job")) == (3, 7)


def test_conflicting_concurrent_write_is_rejected(spark, table, tmp_path, monkeypatch):
    concurrent_table = VersionedTable(spark, str(tmp_path))
    write_parquet = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        for day in ("1970-01-01", "1970-01-02"):
            concurrent_table.drop_days([day])
        concurrent_table.discard_superseded(versions_kept=1)
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another writer"):
        table.replace(table.read())
    assert collect_sorted_rows(table.read(), "value") == [("c",)]


@pytest.mark.parametrize(
    "order", [1, -1], ids=["append overtakes", "rewrite overtakes"]
)
def test_concurrent_rewrite_and_append_do_not_conflict(
    spark, table, monkeypatch, order
):
    slow_write, fast_write = [
        lambda: table.rewrite_days(["1970-01-01"]),
        lambda: table.append(
            make_daily_df(spark, (0, "same day"), (2, "other day")), {"job": 8}
        ),
    ][::order]

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        fast_write()
        writer.parquet(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    slow_write()
    assert collect_sorted_rows(table.read(), "value") == [
        ("a",),
        ("b",),
        ("c",),
        ("other day",),
        ("same day",),
    ]
    assert table.progress("job") == 8


def test_discard_superseded_deletes_only_files_from_current_run(spark, table, tmp_path):
    existing_files = set(tmp_path.rglob("*.parquet"))
    reopened_table = VersionedTable(spark, str(tmp_path))
    reopened_table.replace(make_daily_df(spark, (0, "draft")))
    intermediate_files = set(tmp_path.rglob("*.parquet")) - existing_files
    reopened_table.replace(make_daily_df(spark, (0, "final")))
    reopened_table.discard_superseded(versions_kept=1)

    assert all(file.exists() for file in existing_files)
    assert not any(file.exists() for file in intermediate_files)
    assert collect_sorted_rows(reopened_table.read(), "value") == [("final",)]
    assert set(map(Path, reopened_table.unused_folders())) == {
        file.parent for file in existing_files
    }
