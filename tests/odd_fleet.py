"""Generate a small fleet dataset of edge cases: ties, boundaries, midnights, nulls and extremes.

All data, including the corrupted messages, is synthetic.
"""

import json
import random

from floorpulse.functions.epochs import DAY, HOUR, to_epoch_seconds
from floorpulse.schema import DEVICE_FIELDS, NORMAL_RANGES, READING_FIELDS, STATUSES
from tests.builders import (
    INFINITY,
    NAN,
    make_delivery,
    epoch_to_datetime,
    make_log_record,
)

MACHINES = ["M-7"] * 5 + ["M-1", "M-2", "M-3", "M-10", "m-1", "M-1 ", "", "Ｍ-1", "𝓜-1"]
LOCATIONS = ["Hall"] * 6 + ["hall", "工場", ""]
TIME_STEPS_SECONDS = [
    0,
    0,
    1,
    1,
    30,
    59,
    60,
    60,
    120,
    120,
    120,
    299,
    300,
    301,
    600,
    601,
    1800,
    1801,
]
COORDINATES = [
    (10.0, 179.9999),
    (10.0, -179.9999),
    (10.0004, 179.9999),
    (90.0, 0.0),
    (0.0, 0.0),
    (0, 1),
]
TOPICS = [
    "machine",
    "machine/",
    "machine/a/b",
    "machine//x",
    "machinery/x",
    "$SYS/a",
    "/",
    "a.b",
]
VALID_FILTERS = [
    "#",
    "+",
    "+/+",
    "machine/#",
    "machine/+/#",
    "machine//+",
    "$SYS/#",
    "a.b",
]
FILTERS = [*VALID_FILTERS, "a+", "", "#/a"]


def generate_edge_case_tables(seed=1):
    """Return the rows of all five tables, keyed by table name."""
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    records = _generate_log_records(rng, readings)
    return {
        "sensor_readings": readings,
        "log_records": records,
        "device_messages": _generate_deliveries(rng),
        "offset_commits": _generate_commits(rng, records),
        "topic_subscriptions": [
            {
                "subscription_id": subscription_id,
                "subscriber": "test",
                "topic_filter": topic_filter,
                "qos": 0,
            }
            for subscription_id, topic_filter in enumerate(FILTERS)
        ],
    }


def _generate_reading(rng, machine_id, event_time):
    row = {
        field: _generate_measurement(rng, *bounds)
        for field, bounds in NORMAL_RANGES.items()
    }
    lat, lon = rng.choice(COORDINATES)
    row |= {
        "machine_id": machine_id,
        "timestamp": event_time,
        "status": rng.choice([*STATUSES, "active", "active", "active", "Active"]),
        "location": rng.choice(LOCATIONS),
        "operator_id": rng.choice(["O-1", "O-2", ""]),
        "last_maintenance_date": _clamp_to_int32(
            event_time // DAY * DAY - rng.choice([0, 0, DAY, 60 * DAY])
        ),
        "maintenance_due_date": to_epoch_seconds("2025-03-10")
        + rng.choice([-1, 0, 2 * DAY, 2 * DAY + 1]),
        "error_code": rng.choice([None, None, None, "", "E1", "E1", "e1", "E2"]),
        "error_description": rng.choice([None, "", 'a "b"\n', "Überhitzt"]),
        "gps_coordinates": rng.choice(
            [{"lat": lat, "lon": lon}, {"lon": lon, "lat": lat}]
        ),
        "record_id": f"r-{rng.randrange(3000)}",
        "source_topic": "machine/sensors",
        "processing_timestamp": _clamp_to_int32(
            event_time + rng.choice([0, 1, 600, 601, -5, 2 * DAY])
        ),
    }
    if row["error_code"] == "E2":
        row["defect_count"] = 5
    if rng.random() < 0.05:
        row["gps_coordinates"] = rng.choice(
            [{}, {"lat": None}, {"lat": 91.0, "lon": NAN}]
        )
    return {
        field: None if rng.random() < 0.03 else row[field] for field in READING_FIELDS
    }


def _generate_measurement(rng, low, high):
    if isinstance(low, int):
        return rng.choice(
            [low, high, low - 1, 2**31 - 1, *[rng.randint(low, high)] * 16]
        )
    grid_value = low + (high - low) * rng.randrange(17) / 16
    in_range_values = [grid_value, rng.uniform(low, high)] * 20
    return rng.choice([NAN, INFINITY, -INFINITY, -999.0, -0.0, *in_range_values])


def _clamp_to_int32(value):
    return max(-(2**31), min(2**31 - 1, value))


def _generate_readings(rng):
    midnights = [to_epoch_seconds("2025-03-04") + day * DAY for day in range(7)]
    rows = [dict.fromkeys(READING_FIELDS)] * 2
    for machine_id in MACHINES:
        for base_time in [
            *rng.sample(midnights, 5),
            rng.choice([0, -DAY, -(2**31) + HOUR]),
        ]:
            event_time = base_time - HOUR
            for _ in range(24):
                event_time += rng.choice(TIME_STEPS_SECONDS)
                rows.append(_generate_reading(rng, machine_id, event_time))
    for midnight in midnights:
        for step in range(-15, 16):
            overrides = {
                "temperature": 50.0 + max(step, 0) / 8,
                "vibration": 1.0 + (abs(step) < 2),
            }
            rows.append(
                _generate_reading(rng, "M-steady", midnight + 120 * step) | overrides
            )
    rows += rng.sample(rows, 60)
    rows += [
        row | {"record_id": rng.choice([None, "again"])} for row in rng.sample(rows, 60)
    ]
    rng.shuffle(rows)
    return rows


def _corrupt_message(rng, message):
    text = json.dumps(message)
    if rng.random() < 0.8:
        return text
    return rng.choice(
        [
            "",
            " \n",
            "null",
            "12",
            f"[{text}]",
            text[:-9],
            text[:-1] + ",}",
            text + " and more",
            f"\t{text}\r\n",
            "{}",
            b"\xff\xfe",
            text[:-1] + ', "temperature": "hot"}',
            text[:-1]
            + ', "vibration": 3, "Vibration": 4, "extra": {"a": [1, {"b": null}]}}',
            json.dumps(
                message | {"timestamp": 2**31, "defect_count": 1.0, "machine_id": 7}
            ),
            json.dumps(
                message | {"maintenance_due_date": 10**12, "gps_coordinates": [1, 2]}
            ),
        ]
    )


def _generate_log_records(rng, archived_readings):
    records = [
        make_log_record(0, "not JSON", 0, "broken"),
        make_log_record(5, None, 0, "broken"),
    ]
    for topic, partition, offset in [
        ("machine-data", 0, 2**38 - 40),
        ("machine-data", 1, 0),
        ("machine-data", 7, 2**18 - 40),
        ("Machine-Data", 0, 3),
        ("broken", 1, 9),
    ]:
        sent_at = to_epoch_seconds("2025-03-10T08:00")
        for _ in range(150):
            offset += rng.choice([1] * 20 + [2, 4096, 2**19])
            sent_at += rng.choice(TIME_STEPS_SECONDS) * 2
            event_time = rng.choice(
                [sent_at - rng.choice(TIME_STEPS_SECONDS)] * 12
                + [sent_at - DAY, 0, -1, 299]
            )
            message = _generate_reading(rng, rng.choice(MACHINES), event_time)
            if rng.random() < 0.15:
                message = rng.choice(archived_readings) | rng.choice(
                    [{}, {"record_id": "new"}]
                )
            value = _corrupt_message(rng, message) if rng.random() < 0.98 else None
            log_time = sent_at + rng.choice([0, -90.5])
            records.append(make_log_record(offset, value, partition, topic, log_time))
    rng.shuffle(records)
    return records


def _generate_deliveries(rng):
    rows = []
    for delivery_id in range(400):
        received_at = to_epoch_seconds("2025-03-12T06:00") + 180 * delivery_id
        message = _generate_reading(
            rng, rng.choice(MACHINES), received_at - rng.choice(TIME_STEPS_SECONDS)
        )
        fields = rng.choice([DEVICE_FIELDS] * 9 + [READING_FIELDS])
        payload = _corrupt_message(rng, {field: message[field] for field in fields})
        topic = rng.choice(TOPICS)
        rows.append(
            make_delivery(
                delivery_id, payload, topic, received_at + rng.choice([0, 0.9])
            )
        )
    return rows


def _generate_commits(rng, records):
    return [
        {
            "commit_id": commit_id,
            "group_id": rng.choice(
                ["metrics-writer"] * 2 + ["audit", f"once-{commit_id}"]
            ),
            "topic": rng.choice([record["topic"]] * 15 + ["gone"]),
            "log_partition": record["log_partition"],
            "next_offset": record["log_offset"]
            + rng.choice([0, 1, 1, 2, -(2**20), 2**30]),
            "committed_at": rng.choice(
                [record["log_time"], epoch_to_datetime(to_epoch_seconds("2025-03-13"))]
            ),
        }
        for commit_id, record in enumerate(rng.sample(records, 200))
    ]
