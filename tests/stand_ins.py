"""Fake Kafka and BigQuery connectors, implemented as Python data sources.

The ``folder`` option sets the directory where they capture the options and rows they receive.
"""

import json
import sys
import uuid
from datetime import datetime, timezone
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_captured(capture_dir, kind):
    """Return all items of the given kind that the fake connectors captured in ``capture_dir``."""
    files = Path(capture_dir).glob(f"{kind}-*")
    return [item for file in files for item in json.loads(file.read_text())]


def _capture(options, kind, items):
    text = json.dumps(
        items, default=lambda item: item.decode() if isinstance(item, bytes) else ""
    )
    Path(options["folder"], f"{kind}-{uuid.uuid4().hex}").write_text(text)


def _read_kafka_records(options):
    """Read the lines of ``<folder>/values`` as records from a single Kafka partition."""
    _capture(options, "read-options", [dict(options)])
    values = Path(options["folder"], "values").read_bytes().splitlines()
    sent_at = datetime(2025, 3, 5, tzinfo=timezone.utc)
    return [
        (None, value, "machine-data", 3, offset, sent_at, 0)
        for offset, value in enumerate(values)
    ]


class _BatchReader(DataSourceReader):
    def __init__(self, options):
        self.records = _read_kafka_records(options)
        if "assign" in options:
            bounds = (
                json.loads(options[f"{prefix}Offsets"])
                for prefix in ("starting", "ending")
            )
            self.records = self.records[
                slice(*(bound["machine-data"]["3"] for bound in bounds))
            ]
        self.options = {"folder": options["folder"]}

    def read(self, partition):
        _capture(self.options, "fetched", [len(self.records)])
        return iter(self.records)


class _StreamReader(SimpleDataSourceStreamReader):
    def __init__(self, options):
        self.records = _read_kafka_records(options)

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        return iter(self.records[start["next"] :]), {"next": len(self.records)}

    def readBetweenOffsets(self, start, end):
        return iter(self.records[start["next"] : end["next"]])


class _CapturingWriterMixin:
    def __init__(self, options):
        self.options = dict(options)

    def write(self, rows):
        _capture(self.options, "write-options", [self.options])
        _capture(self.options, "rows", [row.asDict() for row in rows])
        return WriterCommitMessage()


class _BatchWriter(_CapturingWriterMixin, DataSourceWriter):
    pass


class _StreamWriter(_CapturingWriterMixin, DataSourceStreamWriter):
    pass


class FakeBigQueryDataSource(DataSource):
    @classmethod
    def name(cls):
        return "bigquery"

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self.options)


class FakeKafkaDataSource(DataSource):
    @classmethod
    def name(cls):
        return "stand_in_kafka"

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint,"
            " timestamp timestamp, timestampType int"
        )

    def reader(self, schema):
        return _BatchReader(self.options)

    def simpleStreamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        return _BatchWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self.options)
