"""Builders for small test tables. All rows and corrupted payloads are synthetic."""

import json
import os
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from floorpulse.functions.epochs import to_epoch_seconds
from floorpulse.schema import (
    DELIVERY_SCHEMA,
    LOG_SCHEMA,
    READING_SCHEMA,
    READINGS_TOPIC,
)
from floorpulse.sources.tables import TABLE_SCHEMAS, table_path

MIDNIGHT = to_epoch_seconds("2025-03-05")
NAN = float("nan")
INFINITY = float("inf")


def epoch_to_datetime(seconds):
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def make_reading(seconds, machine_id="M-1", **fields):
    """Build a reading timestamped ``seconds`` after MIDNIGHT."""
    return {
        "machine_id": machine_id,
        "location": "Hall",
        "timestamp": MIDNIGHT + seconds,
        **fields,
    }


def as_bytes(value):
    """Encode strings as UTF-8 and other values as JSON, passing bytes and None through."""
    if value is None or isinstance(value, bytes):
        return value
    return (value if isinstance(value, str) else json.dumps(value)).encode()


def make_log_record(offset, value, partition=0, topic=READINGS_TOPIC, at=MIDNIGHT):
    return {
        "topic": topic,
        "log_partition": partition,
        "log_offset": offset,
        "log_value": as_bytes(value),
        "log_time": epoch_to_datetime(at),
        "log_time_type": 0,
    }


def make_delivery(delivery_id, payload, topic="machine/sensors", at=MIDNIGHT):
    return {
        "delivery_id": delivery_id,
        "topic": topic,
        "payload": as_bytes(payload),
        "qos": 1,
        "dup_flag": False,
        "received_at": epoch_to_datetime(at),
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_readings_df(spark, rows):
    return make_df(spark, rows, READING_SCHEMA)


def make_records_df(spark, values):
    """Build a DataFrame of log records from ``values``, with sequential offsets from 0."""
    return make_df(
        spark, (make_log_record(*entry) for entry in enumerate(values)), LOG_SCHEMA
    )


def make_deliveries_df(spark, payloads):
    """Build a DataFrame of deliveries from ``payloads``, with sequential IDs from 0."""
    rows = (make_delivery(*entry) for entry in enumerate(payloads))
    return make_df(spark, rows, DELIVERY_SCHEMA)


def append_parquet_file(folder, rows, schema=READING_SCHEMA):
    """Add a Parquet file to a streaming source directory, giving it the latest modification time."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    temp_path = Path(folder) / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    mtime = temp_path.stat().st_mtime + len(os.listdir(folder))
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))


def append_log_records(folder, values, **metadata):
    """Append ``values`` as log records, with offsets continuing from those already in ``folder``."""
    next_offset = sum(
        pq.read_metadata(file).num_rows for file in Path(folder).glob("*.parquet")
    )
    records = [
        make_log_record(*entry, **metadata) for entry in enumerate(values, next_offset)
    ]
    append_parquet_file(folder, records, LOG_SCHEMA)


def write_tables(folder, **rows_by_table):
    """Write every table to ``folder`` and return its path. Unspecified tables are written empty."""
    for table, schema in TABLE_SCHEMAS.items():
        arrow_table = make_arrow_table(rows_by_table.get(table, []), schema)
        pq.write_table(arrow_table, table_path(str(folder), table))
    return str(folder)


def storage_outage(*_arguments, **_options):
    """Stub a write call to simulate a storage failure."""
    raise OSError("the storage is down")
