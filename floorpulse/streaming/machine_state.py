"""Maintain a table of each machine's latest known state from a stream of readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, timestamp_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from floorpulse.functions.readings import is_finite, present
from floorpulse.schema import NORMAL_RANGES
from floorpulse.sources.versioned import VersionedTable

STATE_FIELDS = ("location", "status", "operator_id", "temperature", "bearing_wear_mm")


def machine_state_writer(
    readings: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into ``table`` by ``machine_id``.

    Each field is stored with its event time, and the merge keeps the maximum (time, value) pair.
    A late reading therefore never overwrites a newer one, and replays are idempotent.
    """
    seen_at = timestamp_seconds("timestamp")
    updates = readings.filter(present("machine_id", "timestamp")).select(
        "machine_id",
        seen_at.alias("first_seen_at"),
        seen_at.alias("last_seen_at"),
        *[
            when(
                is_finite(field) if field in NORMAL_RANGES else present(field),
                struct(seen_at.alias("seen_at"), col(field).alias("value")),
            ).alias(field)
            for field in STATE_FIELDS
        ],
    )
    table.create(updates.schema)
    earliest = F.min("first_seen_at").alias("first_seen_at")
    latest = [F.max(column).alias(column) for column in ("last_seen_at", *STATE_FIELDS)]

    def upsert(batch_df: DataFrame, _: int) -> None:
        table.replace(
            batch_df.unionByName(table.read())
            .groupBy("machine_id")
            .agg(earliest, *latest)
        )
        table.discard_superseded()

    return updates.writeStream.foreachBatch(upsert)


def read_machine_state(table: VersionedTable) -> DataFrame:
    """Return one row per machine with each field's latest value, or null if it was never set."""
    return table.read().withColumns(
        {field: col(field)["value"] for field in STATE_FIELDS}
    )
