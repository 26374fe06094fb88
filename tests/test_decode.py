"""Tests for decoding, cleaning and encoding individual messages."""

import json
import math
import random

from pyspark.sql.functions import col

from floorpulse.operators.clean import clean_readings, run_sql
from floorpulse.operators.decode import decode, decode_wide_timestamps
from floorpulse.plans.decoding import republish_readings_json
from floorpulse.schema import NORMAL_RANGES, READING_FIELDS, READING_SCHEMA
from tests.builders import (
    INFINITY,
    MIDNIGHT,
    NAN,
    make_reading,
    make_readings_df,
    make_records_df,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

# Synthetic log values, some deliberately malformed, and their expected non-null fields.
DECODE_CASES = [
    (None, {}),
    (" ", {}),
    ("12", {}),
    ('[{"machine_id": "M-1"}]', {}),
    ('{"machine_id": "M-1", "temperature": 5', {}),
    ('{"machine_id": "M-1",}', {}),
    ('{"machine_id": "M-1", "temperature": hot, "vibration": 1}', {}),
    ('{"machine_id": "M-1"} and more', {"machine_id": "M-1"}),
    ("{'machine_id': 'M-1'}", {"machine_id": "M-1"}),
    (b'{"location": "S\xfcd"}', {"location": "S\N{REPLACEMENT CHARACTER}d"}),
    ('{"Machine_Id": "M-1", "unknown": [1], "status": ""}', {"status": ""}),
    (
        '{"temperature": 50, "vibration": "1.5", "defect_count": true}',
        {"temperature": 50.0},
    ),
    ('{"defect_count": 2.0, "runtime_hours": "12", "timestamp": 2147483648}', {}),
    ('{"timestamp": -2147483648}', {"timestamp": -(2**31)}),
    (
        '{"temperature": NaN, "vibration": "Infinity"}',
        {"temperature": NAN, "vibration": INFINITY},
    ),
    (
        '{"machine_id": 17, "status": {"x": [1]}}',
        {"machine_id": "17", "status": '{"x":[1]}'},
    ),
    ('{"vibration": 1, "vibration": 2}', {"vibration": 2.0}),
    ('{"vibration": "x", "vibration": 2}', {"vibration": 2.0}),
    ('{"vibration": 1, "vibration": "x", "status": "idle"}', {"status": "idle"}),
    (
        '{"gps_coordinates": {"lat": 1, "lon": "x"}, "status": "idle"}',
        {"status": "idle"},
    ),
    ('{"gps_coordinates": {"lat": {"a": 1}}, "status": "idle"}', {"status": "idle"}),
    ('{"gps_coordinates": [1, 2], "status": "idle"}', {"status": "idle"}),
    ('{"gps_coordinates": {"lat": 1, "lat": 2}}', {"gps_coordinates": {"lat": 2.0}}),
    ('{"gps_coordinates": {"lat": "x", "lat": 2}}', {}),
    ('{"gps_coordinates": {"lat": null}}', {"gps_coordinates": {"lat": None}}),
    ('{"status": "idle", "temperature": +INF}', {}),
    ('{"status": "idle", "unknown": [-INF]}', {}),
    ('{"status": "-INF", "temperature": "-INF"}', {"status": "-INF"}),
    (
        '{"temperature": "\\u002bINF", "vibration": -Infinity} +INF',
        {"vibration": -INFINITY},
    ),
    ('{"gps_coordinates": {"lat": "+Infinity"}, "status": "+I"}', {"status": "+I"}),
    *[
        (
            f'{{"temperature":50,"x":{nested},"temperature":"x","status":"a"}}, [{{',
            {"status": "a"},
        )
        for nested in ("[" * depth + '"],", {}' + "]" * depth for depth in (1, 33, 500))
    ],
]


def to_comparable_text(fields):
    """Serialize fields to JSON so that NaN equals NaN and 1 differs from 1.0."""
    return json.dumps(fields, sort_keys=True)


def test_decode_nulls_only_malformed_fields_and_messages(spark):
    records = make_records_df(spark, [value for value, _ in DECODE_CASES])
    decoded = (
        decode(records, keep=["log_offset"]).orderBy("log_offset").drop("log_offset")
    )
    assert decoded.schema == READING_SCHEMA
    for row, (value, expected) in zip(decoded.collect(), DECODE_CASES, strict=True):
        non_null = {
            name: field for name, field in row.asDict().items() if field is not None
        }
        assert to_comparable_text(non_null) == to_comparable_text(expected), value


def test_decoding_field_subset_matches_full_decode(spark):
    records = make_records_df(spark, [value for value, _ in DECODE_CASES])
    fields = ["machine_id", "vibration", "timestamp"]
    expected = collect_sorted_rows(
        decode(records, keep=["log_offset"]), "log_offset", *fields
    )
    assert_same_rows(
        collect_sorted_rows(decode(records, fields, keep=["log_offset"])), expected
    )


def test_decode_matches_python_parser_on_fuzzed_messages(spark):
    field_types = {
        "vibration": (int, float),
        "defect_count": (int,),
        "runtime_hours": (int,),
    }
    original = (
        '{"vibration": 1.5, "x": ["a"], "defect_count": {"y": [2]}, "runtime_hours": 7,'
        ' "defect_count": 3, "vibration": "4"}'
    )
    rng = random.Random(12)
    texts, expected = [], []
    for offset in range(4000):
        pos = rng.randrange(len(original))
        text = (
            original[:pos]
            + rng.choice(["", *'{}[]",:\\ 0-.'])
            + original[pos + rng.randrange(4) :]
        )
        try:
            message, _ = json.JSONDecoder().raw_decode(text.lstrip())
        except ValueError:
            message = None
        fields = message if isinstance(message, dict) else {}
        valid_fields = {
            key: value
            for key, value in fields.items()
            if type(value) in field_types.get(key, ())
        }
        texts.append(text)
        expected.append((offset, *map(valid_fields.get, field_types)))
    assert_same_rows(
        collect_sorted_rows(
            decode(make_records_df(spark, texts), field_types, ["log_offset"])
        ),
        expected,
    )


def test_wide_timestamps_accept_post_2038_dates_and_reject_milliseconds(spark):
    epochs = [MIDNIGHT, 2**31, MIDNIGHT * 1000, 2**63]
    decoded = decode_wide_timestamps(
        make_records_df(spark, [{"timestamp": epoch} for epoch in epochs])
    )
    assert collect_sorted_rows(
        decoded, "log_offset", "event_epoch", "event_timestamp", "wide_fields"
    ) == [
        (0, MIDNIGHT, MIDNIGHT, 0),
        (1, 2**31, 2**31, 1),
        (2, MIDNIGHT * 1000, None, 1),
        (3, None, None, 0),
    ]


def test_cleaning_replaces_only_nulls_with_zero(spark):
    [row] = clean_readings(
        make_readings_df(spark, [{"temperature": NAN, "vibration": -999.0}])
    ).collect()
    assert math.isnan(row.temperature) and row.vibration == -999.0
    assert all(
        row[field] == 0 for field in NORMAL_RANGES.keys() - {"temperature", "vibration"}
    )
    assert row.event_timestamp is None and row.machine_id is None


def test_run_sql_matches_clean_readings_and_accepts_custom_query(spark):
    readings = make_readings_df(
        spark, [make_reading(0, temperature=60.0), {"timestamp": -1}, {}]
    )
    assert run_sql(readings).schema == clean_readings(readings).schema
    assert collect_sorted_rows(run_sql(readings)) == collect_sorted_rows(
        clean_readings(readings)
    )
    assert collect_sorted_rows(
        run_sql(readings, "SELECT min(event_time) FROM machine_data")
    ) == [(-1,)]


def test_republished_messages_round_trip(spark, odd_dir, odd_rows):
    published = republish_readings_json(spark, odd_dir)
    decoded = decode(published.select(col("message").cast("binary").alias("log_value")))
    source = make_readings_df(spark, odd_rows["sensor_readings"])
    assert sorted(
        to_comparable_text(row.asDict()) for row in decoded.collect()
    ) == sorted(to_comparable_text(row.asDict()) for row in source.collect())
    for message, null_fields in collect_sorted_rows(
        published, "message", "null_fields"
    ):
        fields = json.loads(message)
        assert list(fields) == list(READING_FIELDS)
        assert null_fields == list(fields.values()).count(None)
