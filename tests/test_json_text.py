"""Tests for JSON validation and enrichment against Python's parser on edge cases and fuzzed text."""

import json
import random
from collections import Counter

import pytest

from floorpulse.operators.audits import profile_payload_schema
from floorpulse.operators.deliveries import (
    filter_accepted,
    validate_payloads,
    to_log_messages,
)
from tests.builders import MIDNIGHT, make_deliveries_df
from tests.comparing import collect_sorted_rows

# All payloads, including the malformed ones, are synthetic test data.
WELL_FORMED = [
    "{}",
    " \t{ \n}\r\n",
    '{"a":1}',
    '{"a": -0.5e+3, "b": [true, false, null], "c": {"d": {}}, "": ""}',
    '{"a": NaN, "b": Infinity, "c": -Infinity, "d": "+INF -INF", "e": 10}',
    '{"a": 1, "a": "2", "b": {"a": 3, "a": 4}}',
    '{"record_id": {"x": [1, "}"]}, "k": "it\'s", "source_topic": null}',
    '{"record\\u005fid": 5, "q\\"": "\\\\", "t": ":1,\\"x\\":", "12": "\\ud83d\\ude00 工場"}',
    '{"big": 123456789012345678901234567890, "tiny": 1e-400, "huge": 1E400}',
    *[
        '{"record_id": "old", "deep": ' + "[" * depth + "]" * depth + "}"
        for depth in (20, 33, 500)
    ],
    '[{"a": 1}]',
    '"text"',
    "12",
    "null",
    "NaN",
]
MALFORMED = [
    "",
    " \n",
    "}",
    '{"a":1',
    '{"a":{}',
    '{"a":"x}',
    '{"a":1,}',
    "{,}",
    '{"a":1} junk',
    '{"a":1}}',
    '{"a":1}{"b":2}',
    '{"a":1},{"b":2}',
    '{"a":1}] x',
    '{"a":1},"value":{"b":2}',
    '1,"x":2',
    '{"a":1}\0',
    '\N{ZERO WIDTH NO-BREAK SPACE}{"a":1}',
    '{"a":1}\N{NO-BREAK SPACE}',
    "{'a':1}",
    "{a:1}",
    '{"a":"\n"}',
    '{"a":"\\x"}',
    '{"a":1/**/}',
    *[
        f'{{"a":{number}}}'
        for number in ("01", "+1", ".5", "1.", "1.5.3", "-", "1e", "0x1")
    ],
    *[
        f'{{"a":{token}}}'
        for token in ("+INF", "-INF", "+Infinity", "nan", "-NaN", "True", "nulll")
    ],
]
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    fuzzed = []
    for _ in range(6000):
        text = rng.choice(WELL_FORMED)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", "", *"{}[]\",:'\\ \t01-+.eIN"])
            text = text[:pos] + inserted + text[pos + rng.choice([0, 1]) :]
        fuzzed.append(text)
    return WELL_FORMED + MALFORMED + fuzzed


def get_expected_json_error(text):
    try:
        return None if isinstance(json.loads(text), dict) else "not_object"
    except ValueError:
        return "bad_json"


def test_payload_validation_matches_strict_parser(spark, texts):
    reasons = collect_sorted_rows(
        validate_payloads(make_deliveries_df(spark, texts)), "delivery_id", "reason"
    )
    assert {get_expected_json_error(text) for text in MALFORMED} == {"bad_json"}
    assert len(reasons) == len(texts)
    assert [
        texts[index]
        for index, reason in reasons
        if reason != get_expected_json_error(texts[index])
    ] == []


def test_enrichment_sets_metadata_keys_once_and_preserves_other_values(spark, texts):
    enriched = to_log_messages(
        filter_accepted(validate_payloads(make_deliveries_df(spark, texts)))
    )
    messages = collect_sorted_rows(enriched, "sequence", "message")
    assert len(messages) == sum(get_expected_json_error(text) is None for text in texts)
    for index, message in messages:
        actual = json.loads(message)
        metadata = {
            "record_id": actual["record_id"],
            "source_topic": "machine/sensors",
            "processing_timestamp": MIDNIGHT,
        }
        expected = json.loads(texts[index]) | metadata
        assert json.dumps(actual, sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )
        assert len(json.loads(message, object_pairs_hook=list)) == len(
            expected
        ), message


def test_schema_profile_counts_type_of_last_value_per_key(spark, texts):
    valid = [
        json.loads(text) for text in texts if get_expected_json_error(text) is None
    ]
    expected = Counter(
        (key.encode(errors="replace").decode(), JSON_TYPES[type(value)])
        for message in valid
        for key, value in message.items()
    )
    profile = profile_payload_schema(make_deliveries_df(spark, texts))
    actual = collect_sorted_rows(
        profile, "key_name", "json_type", "message_count", "share"
    )
    assert {(key, json_type): count for key, json_type, count, _ in actual} == expected
    assert all(share == count / len(valid) for *_, count, share in actual)


def test_large_payloads_are_validated_without_truncation(spark):
    payload = json.dumps(
        {"note": 'a"}' * 200_000, "samples": list(range(50_000)), "record_id": 1}
    )
    validated = validate_payloads(
        make_deliveries_df(spark, [payload, payload[:-1] + ",}"])
    )
    assert collect_sorted_rows(validated, "delivery_id", "reason") == [
        (0, None),
        (1, "bad_json"),
    ]
    [(message,)] = collect_sorted_rows(
        to_log_messages(filter_accepted(validated)), "message"
    )
    assert json.loads(message)["samples"][-1] == 49_999
