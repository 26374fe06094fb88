"""Test the bridge's delivery filtering, metadata enrichment and restart behaviour."""

import uuid

import pytest

from floorpulse.functions.epochs import DAY
from floorpulse.operators import deliveries
from floorpulse.operators.repairs import repaired_deliveries, with_repairs
from floorpulse.plans import bridging
from floorpulse.schema import DELIVERY_SCHEMA
from floorpulse.sources.logs import FileLog
from floorpulse.sources.sinks import parquet_sink
from floorpulse.sources.tables import stream_parquet
from floorpulse.streaming.bridge import Bridge
from tests.builders import (
    MIDNIGHT,
    make_deliveries_df,
    make_delivery,
    make_df,
    append_parquet_file,
)
from tests.comparing import collect_sorted_rows

TOPICS = [
    "machine",
    "machine/",
    "machine/a/b",
    "machinery/a",
    "Machine/a",
    "$SYS/a",
    "a.b",
    "axb",
]

# Each case is (deliberately corrupted payload, expected repairs, expected repaired text).
REPAIR_CASES = [
    (b'\xef\xbb\xbf{"a": 1}', "byte_order_mark", '{"a": 1}'),
    (b'{"a": "S\xfcd"}', "latin_1", '{"a": "Süd"}'),
    ('{"a": "} x"}\0', "trailer", '{"a": "} x"}'),
    ('{"a": {"b": 1}} crc=5f', "trailer", '{"a": {"b": 1}}'),
    (
        """{'a': "it's 'x'", 'b': ''}""",
        "single_quotes",
        """{"a": "it's 'x'", "b": ""}""",
    ),
    ('{"a": [1, 2, ], "b": ",}",}', "trailing_comma", '{"a": [1, 2 ], "b": ",}"}'),
    ("{'a': 1,};", "trailer,single_quotes,trailing_comma", '{"a": 1}'),
    ('{"a": {"b": 1}, "c": 2', None, None),
    ('{"a": {"b": 1}, ', None, None),
    ('{"a": 1}{"a": 2}', None, None),
    ("[1]", None, None),
    (b'{"a": "M\xc3\xbcnchen \xfc"}', None, None),
    (b"\x82\xa2\xff", None, None),
    ("", None, None),
]


def run_bridge(spark, base_dir, rows, **options):
    """Append rows to the landing directory, run the bridge, and return the full log and rejects."""
    append_parquet_file(base_dir / "landing", rows, DELIVERY_SCHEMA)
    source = stream_parquet(spark, f"{base_dir}/landing", DELIVERY_SCHEMA)
    log = FileLog(f"{base_dir}/log")
    rejects_path = f"{base_dir}/rejects"
    Bridge(
        source, log, parquet_sink(rejects_path), f"{base_dir}/checkpoint", **options
    ).run()
    return log.read(spark), spark.read.parquet(rejects_path)


@pytest.mark.parametrize(
    ("topic_filter", "expected"),
    [
        ("machine/#", {"machine", "machine/", "machine/a/b"}),
        ("machine/+", {"machine/"}),
        ("+/a", {"machinery/a", "Machine/a"}),
        ("#", set(TOPICS) - {"$SYS/a"}),
        ("$SYS/#", {"$SYS/a"}),
        ("a.b", {"a.b"}),
    ],
)
def test_topic_filters(spark, topic_filter, expected):
    deliveries_df = make_df(
        spark, [make_delivery(0, "{}", topic) for topic in TOPICS], DELIVERY_SCHEMA
    )
    assert {
        row.topic
        for row in deliveries.filter_subscribed(deliveries_df, topic_filter).collect()
    } == expected


@pytest.mark.parametrize("topic_filter", ["", "a+", "a/#/b", "a#"])
def test_invalid_topic_filter_raises(spark, topic_filter):
    with pytest.raises(ValueError, match="topic filter"):
        deliveries.filter_subscribed(make_deliveries_df(spark, []), topic_filter)


def test_forwards_valid_deliveries_and_rejects_invalid_ones(spark, tmp_path):
    # The malformed payloads are synthetic test data.
    payloads = [{"source_topic": "forged", "extra": None}, b"\xff", "é" * 150, "[1]"]
    rows = [
        make_delivery(delivery_id, payload, at=-0.5)
        for delivery_id, payload in enumerate(payloads)
    ]
    log_df, rejects_df = run_bridge(
        spark, tmp_path, [*rows, make_delivery(9, "junk", "gateway/health")]
    )

    assert collect_sorted_rows(log_df, "topic", "log_key") == [("machine-data", None)]
    forwarded_df = deliveries.parse_forwarded_messages(log_df)
    assert collect_sorted_rows(
        forwarded_df, "source_topic", "processing_timestamp", "key_count"
    ) == [("machine/sensors", -1, 4)]
    assert collect_sorted_rows(
        rejects_df, "delivery_id", "reason", "payload", "payload_bytes", "preview"
    ) == [
        (1, "bad_utf8", b"\xff", 1, None),
        (2, "bad_json", ("é" * 150).encode(), 300, "é" * 100),
        (3, "not_object", b"[1]", 3, "[1]"),
    ]


def test_restart_deduplicates_replays_without_dropping_late_deliveries(spark, tmp_path):
    first_batch = [
        make_delivery(1, "{}"),
        make_delivery(2, "junk"),
        make_delivery(3, "{}", at=MIDNIGHT + 400 * DAY),
    ]
    before_df, _ = run_bridge(spark, tmp_path, first_batch, replay_window="1 day")
    second_batch = [
        *first_batch,
        make_delivery(4, "{}"),
        make_delivery(4, "{}"),
        make_delivery(5, "{}", at=0),
    ]
    after_df, rejects_df = run_bridge(
        spark, tmp_path, second_batch, replay_window="1 day"
    )

    assert collect_sorted_rows(after_df, "log_offset") == [(1,), (3,), (4,), (5,)]
    assert set(collect_sorted_rows(before_df)) < set(collect_sorted_rows(after_df))
    assert collect_sorted_rows(rejects_df, "delivery_id") == [(2,)]


@pytest.mark.parametrize("random_ids", [False, True])
def test_record_ids_are_unique_and_deterministic_unless_random(
    spark, tmp_path, random_ids
):
    def run_and_collect_ids(base_dir):
        rows = [
            make_delivery(delivery_id, {"record_id": "same"})
            for delivery_id in range(20)
        ]
        log_df, _ = run_bridge(spark, base_dir, rows, random_ids=random_ids)
        return {
            uuid.UUID(row.record_id)
            for row in deliveries.parse_forwarded_messages(log_df).collect()
        }

    assert len(
        run_and_collect_ids(tmp_path / "first")
        | run_and_collect_ids(tmp_path / "second")
    ) == (40 if random_ids else 20)


def test_each_subscribed_delivery_is_either_forwarded_or_quarantined(
    spark, odd_dir, odd_rows
):
    forwarded = collect_sorted_rows(
        bridging.bridge_device_messages(spark, odd_dir), "delivery_id"
    )
    quarantined = collect_sorted_rows(
        bridging.quarantine_bad_messages(spark, odd_dir), "delivery_id"
    )
    assert forwarded and quarantined
    assert sorted(forwarded + quarantined) == [
        (row["delivery_id"],)
        for row in odd_rows["device_messages"]
        if row["topic"].split("/")[0] == "machine"
    ]


def test_repairs_fix_encoding_and_syntax_but_skip_ambiguous_payloads(spark):
    attempts_df = with_repairs(
        make_deliveries_df(spark, [payload for payload, *_ in REPAIR_CASES])
    )
    assert collect_sorted_rows(
        attempts_df, "delivery_id", "repairs", "repaired_text"
    ) == [
        (delivery_id, repairs, text)
        for delivery_id, (_, repairs, text) in enumerate(REPAIR_CASES)
    ]
    reasons = collect_sorted_rows(
        deliveries.validate_payloads(repaired_deliveries(attempts_df)), "reason"
    )
    assert reasons == [(None,) for *_, text in REPAIR_CASES if text]


def test_each_quarantined_delivery_gets_one_repair_attempt(spark, sample_dir):
    attempts_df = bridging.repair_rejected_messages(spark, sample_dir)
    quarantined_df = bridging.quarantine_bad_messages(spark, sample_dir)
    assert collect_sorted_rows(attempts_df, "delivery_id") == collect_sorted_rows(
        quarantined_df, "delivery_id"
    )
    assert 0 < attempts_df.dropna(subset="repaired_text").count() < attempts_df.count()
