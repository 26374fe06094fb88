"""Partitioned message logs backed by Kafka or a Parquet folder.

Both backends return records in ``LOG_SCHEMA``. Their writers accept *messages*: rows with the
columns ``topic``, ``message`` (text), ``sent_at`` (timestamp) and ``sequence`` (unique number).
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    pmod,
    unix_seconds,
    unix_timestamp,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from floorpulse.functions.epochs import HOUR
from floorpulse.operators.positions import (
    OffsetRanges,
    filter_from_positions,
    filter_by_topic,
    create_positions_df,
    filter_by_offset_ranges,
)
from floorpulse.operators.skew import broadcast_if_small
from floorpulse.schema import LOG_SCHEMA
from floorpulse.sources.sinks import Sink, parquet_sink
from floorpulse.sources.storage import Folder
from floorpulse.sources.tables import stream_parquet

StartingOffsets = Literal["earliest", "latest"] | Mapping[int, int]

# Maps Spark's Kafka source columns to their names in ``LOG_SCHEMA``.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "log_partition",
    "offset": "log_offset",
    "key": "log_key",
    "value": "log_value",
    "timestamp": "log_time",
    "timestampType": "log_time_type",
}

# Without this limit, a single task reads an entire Kafka partition regardless of its size.
_RECORDS_PER_TASK = 500_000
_START_FILE = "start.json"
# Grace period: how long after its modification time a late-arriving file still counts as new.
_LANDING_SECONDS = HOUR


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka. The connector must be on Spark's classpath.

    ``options`` are passed to the connector. Set ``format`` to use another connector with the same
    columns.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    format: str = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the retained records of all topics except Kafka's internal topics."""
        options = self._source_settings(subscribePattern="(?!__).*")
        return self._as_records(
            spark.read.format(self.format).options(**options).load()
        )

    def read_ranges(self, spark: SparkSession, ranges: OffsetRanges) -> DataFrame:
        """Read the given offset ranges. Unlike a filter, this avoids fetching other records."""
        start_offsets = defaultdict(dict)
        end_offsets = defaultdict(dict)
        for (topic, partition), offsets in ranges.items():
            start_offsets[topic][partition], end_offsets[topic][partition] = (
                offsets.start,
                offsets.stop,
            )
        options = self._source_settings(
            assign=json.dumps(
                {topic: list(partitions) for topic, partitions in start_offsets.items()}
            ),
            startingOffsets=json.dumps(start_offsets),
            endingOffsets=json.dumps(end_offsets),
        )
        return self._as_records(
            spark.read.format(self.format).options(**options).load()
        )

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        start: StartingOffsets,
        checkpoint_dir: str,
    ) -> DataFrame:
        """Stream a topic from ``start``. The connector checkpoints the starting offsets itself."""
        offsets = start if isinstance(start, str) else json.dumps({topic: dict(start)})
        options = self._source_settings(subscribe=topic, startingOffsets=offsets)
        return self._as_records(
            spark.readStream.format(self.format).options(**options).load()
        )

    def append(self, messages_df: DataFrame) -> None:
        """Write a batch of messages with at-least-once semantics."""
        writer = self._as_values(messages_df).write.format(self.format).mode("append")
        writer.options(**self._settings()).save()

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends messages with at-least-once semantics."""
        return Sink(self.format, self._settings()).writer(self._as_values(messages_df))

    def _settings(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }

    def _source_settings(self, **extra_options: str) -> dict[str, str]:
        return self._settings(
            maxRecordsPerPartition=str(_RECORDS_PER_TASK), **extra_options
        )

    @staticmethod
    def _as_records(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.withColumnsRenamed(KAFKA_COLUMNS).select(
            [col(column.name).cast(column.dataType) for column in LOG_SCHEMA]
        )

    @staticmethod
    def _as_values(messages_df: DataFrame) -> DataFrame:
        return messages_df.select("topic", col("message").cast("binary").alias("value"))


@dataclass(frozen=True)
class FileLog:
    """A message log backed by Parquet. ``options`` are passed to Spark's file stream source.

    There is no broker to assign offsets, so a message's ``sequence`` is used as its offset and
    hashed to one of ``partitions`` partitions.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 8

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the log folder exists."""
        return Folder(spark, self.path).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records of all topics."""
        return spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def read_ranges(self, spark: SparkSession, ranges: OffsetRanges) -> DataFrame:
        """Read the given offset ranges."""
        return filter_by_offset_ranges(self.read(spark), ranges)

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        start: StartingOffsets,
        checkpoint_dir: str,
    ) -> DataFrame:
        """Stream a topic from ``start``.

        The start position is resolved on the first call, saved under ``checkpoint_dir`` and then
        reused, so a restart from "latest" still reads records that arrived in the meantime.
        """
        checkpoint_folder = Folder(spark, checkpoint_dir)
        if not checkpoint_folder.exists(_START_FILE):
            initial_position = self._position_of(spark, start, checkpoint_dir)
            checkpoint_folder.publish_text(_START_FILE, json.dumps(initial_position))
        position = json.loads(checkpoint_folder.read_text(_START_FILE))

        records_df = filter_by_topic(
            stream_parquet(spark, self.path, LOG_SCHEMA, **self.options), topic
        )
        if "history" in position:
            history_path = f"{checkpoint_dir}/{position['history']}"
            history_df = spark.read.schema("file string").parquet(history_path)
            recent_df = records_df.filter(
                _file_modification_time() >= position["from_second"]
            ).select("*", _file_path())
            return recent_df.join(
                broadcast_if_small(history_df), "file", "left_anti"
            ).drop("file")
        if "offsets" in position:
            return filter_from_positions(
                records_df, create_positions_df(spark, dict(position["offsets"]))
            )
        if position:
            raise ValueError(
                f"{checkpoint_dir} holds a start position of an unknown kind"
            )
        return records_df

    def append(self, messages_df: DataFrame) -> None:
        """Append a batch of messages after the highest existing offset."""
        spark = messages_df.sparkSession
        if Folder(spark, self.path).exists("_spark_metadata"):
            raise ValueError(
                f"a stream writes {self.path}, so readers would skip appended files"
            )
        max_offset = (
            self.read(spark).agg(F.max("log_offset")).first()[0]
            if self.exists(spark)
            else None
        )
        next_offset = 0 if max_offset is None else max_offset + 1
        shifted_df = messages_df.withColumn("sequence", col("sequence") + next_offset)
        self._as_records(shifted_df).write.mode("append").parquet(self.path)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends messages with exactly-once semantics."""
        return parquet_sink(self.path).writer(self._as_records(messages_df))

    def _position_of(
        self, spark: SparkSession, start: StartingOffsets, checkpoint_dir: str
    ) -> dict:
        if start == "earliest":
            return {}
        if start == "latest":
            return self._note_history(spark, checkpoint_dir)
        if isinstance(start, Mapping):
            return {"offsets": list(start.items())}
        raise ValueError(
            f"start must be 'earliest', 'latest' or offsets, not {start!r}"
        )

    def _note_history(self, spark: SparkSession, checkpoint_dir: str) -> dict:
        """Snapshot the file listing so that a stream starting at "latest" skips existing files.

        Tracks files instead of offsets because files may arrive out of offset order. A cutoff on
        modification time lets Spark prune old files without reading them. More recent files are
        listed in a table to distinguish them from late-arriving ones.
        """
        listing_df = spark.read.format("binaryFile").load(self.path)
        files_df = listing_df.select(
            _file_path(), _file_modification_time().alias("second")
        )
        latest_mtime = files_df.agg(least(F.max("second"), unix_timestamp())).first()[0]
        cutoff = latest_mtime - _LANDING_SECONDS
        table_name = f"history-{uuid.uuid4().hex}"
        files_df.filter(col("second") >= cutoff).write.parquet(
            f"{checkpoint_dir}/{table_name}"
        )
        return {"from_second": cutoff, "history": table_name}

    def _as_records(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.select(
            "topic",
            pmod(xxhash64("sequence"), lit(self.partitions)).alias("log_partition"),
            col("sequence").alias("log_offset"),
            lit(None).cast("binary").alias("log_key"),
            col("message").cast("binary").alias("log_value"),
            col("sent_at").alias("log_time"),
            lit(0).alias("log_time_type"),
        )


MessageLog = KafkaLog | FileLog


def open_log(uri: str, options: Mapping[str, str] | None = None) -> MessageLog:
    """Return a ``KafkaLog`` for ``kafka://host:port[,host:port]``, otherwise a ``FileLog``."""
    if uri.startswith("kafka://"):
        return KafkaLog(uri.removeprefix("kafka://"), options or {})
    return FileLog(uri, options or {})


def _file_path() -> Column:
    return col("_metadata.file_path").alias("file")


def _file_modification_time() -> Column:
    return unix_seconds("_metadata.file_modification_time")
