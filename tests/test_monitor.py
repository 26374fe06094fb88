"""Tests for the log monitor report and for finding each partition's first decodable record."""

import logging

from floorpulse.jobs import monitor
from floorpulse.jobs.monitor import monitor_log
from floorpulse.operators.log_inspection import (
    find_first_decodable_records,
    sample_latest_records,
)
from floorpulse.schema import LOG_SCHEMA
from floorpulse.sources.logs import FileLog
from tests.builders import (
    append_parquet_file,
    append_log_records,
    make_log_record,
    make_records_df,
)
from tests.comparing import collect_sorted_rows

# Deliberately malformed test values.
MALFORMED_PAYLOADS = [b"\xff", None, "{cut"]


def test_report_includes_topics_offsets_and_latest_decodable_message(
    spark, tmp_path, caplog
):
    append_log_records(
        tmp_path, [*({"n": index} for index in range(40)), *MALFORMED_PAYLOADS]
    )
    append_log_records(tmp_path, ["{}"], topic="other")
    with caplog.at_level(logging.INFO, "floorpulse"):
        report = monitor_log(spark, FileLog(str(tmp_path)))

    assert (report.target_exists, report.end_offset_total) == (True, 43)
    assert [record.log_offset for record in report.sample] == list(range(42, 12, -1))
    assert report.first_message == '{"n": 39}'
    assert "['machine-data', 'other']" in caplog.text
    assert caplog.text.count("does not decode") == len(MALFORMED_PAYLOADS)


def test_sample_spans_offset_gaps(spark, tmp_path):
    positions = [(0, 10**exponent) for exponent in range(7)] + [(1, 5)]
    append_parquet_file(
        tmp_path,
        [make_log_record(offset, "{}", partition) for partition, offset in positions],
        LOG_SCHEMA,
    )
    sample = monitor_log(spark, FileLog(str(tmp_path)), sample_size=4).sample
    assert [record[:2] for record in sample] == [
        (0, 10**6),
        (1, 5),
        (0, 10**5),
        (0, 10**4),
    ]


def test_sample_matches_full_scan_with_malformed_and_duplicate_records(spark, tmp_path):
    values = [*MALFORMED_PAYLOADS, "", "{}"] * 20
    records = [
        make_log_record(3 * index, value, index % 2)
        for index, value in enumerate(values)
    ]
    append_parquet_file(tmp_path, records + records[:70], LOG_SCHEMA)
    log = FileLog(str(tmp_path))
    expected = (
        sample_latest_records(log.read(spark))
        .orderBy("tail_rank", "log_partition")
        .take(30)
    )
    assert monitor_log(spark, log).sample == expected


def test_large_offset_gap_does_not_checkpoint_entire_log(spark, tmp_path, monkeypatch):
    append_parquet_file(
        tmp_path,
        [make_log_record(offset, "{}") for offset in (*range(500), 10**5)],
        LOG_SCHEMA,
    )
    row_counts = []
    monkeypatch.setattr(
        monitor, "checkpointed", lambda df: row_counts.append(df.count()) or df
    )
    sample = monitor_log(spark, FileLog(str(tmp_path))).sample
    assert [record.log_offset for record in sample] == [10**5, *range(499, 470, -1)]
    assert max(row_counts) == 1


def test_missing_target_topic_is_reported_and_not_sampled(spark, tmp_path, caplog):
    append_log_records(tmp_path, ["{}"], topic="Machine-Data")
    report = monitor_log(spark, FileLog(str(tmp_path)))
    assert (report.target_exists, report.sample) == (False, [])
    assert collect_sorted_rows(report.partitions, "topic", "is_target") == [
        ("Machine-Data", False)
    ]
    assert "does not exist" in caplog.text


def test_finds_first_decodable_record_beyond_initial_scan_range(spark):
    actual = find_first_decodable_records(
        make_records_df(spark, [*MALFORMED_PAYLOADS * 3, " null ", "{}"]), head=4
    )
    assert collect_sorted_rows(actual, "log_offset", "value_text", "failed_before") == [
        (9, " null ", 9)
    ]
