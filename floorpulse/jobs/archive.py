"""Readings archive: upserts by record id, retention and compaction."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    when,
)

from floorpulse.functions.epochs import utc_day
from floorpulse.functions.readings import present
from floorpulse.operators.decode import decode
from floorpulse.operators.skew import broadcast_if_small, semi_join
from floorpulse.schema import LOG_POSITION, READING_FIELDS
from floorpulse.sources.storage import checkpointed
from floorpulse.sources.versioned import UNDATED_PARTITION, VersionedTable

TARGET_FILE_BYTES = 32 * 1024 * 1024


def open_archive_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a readings table partitioned by UTC arrival date."""
    return VersionedTable(spark, path, _arrival_day())


def expire_partitions(table: VersionedTable, cutoff_date: date) -> list[str]:
    """Drop partitions before ``cutoff_date`` and return their dates. Undated rows are retained."""
    days = [
        day
        for day in table.days()
        if day != UNDATED_PARTITION and date.fromisoformat(day) < cutoff_date
    ]
    if days:
        table.drop_days(days)
    return days


def compact_partitions(
    table: VersionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact partitions with more files than the target size requires and return their dates."""
    days = [
        day
        for day, (file_count, total_bytes) in table.footprint().items()
        if file_count > math.ceil(total_bytes / target_file_bytes)
    ]
    if days:
        table.rewrite_days(days)
    return days


def expire_and_compact(table: VersionedTable, cutoff_date: date) -> DataFrame:
    """Apply retention and compaction, returning row counts per partition before and after."""
    before_df = table.read().select(_arrival_day(), lit(False).alias("is_after"))
    expired_days = expire_partitions(table, cutoff_date)
    compact_partitions(table)
    after_df = table.read().select(
        _arrival_day(), lit(True).alias("is_after"), "machine_id"
    )
    report_df = checkpointed(
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy("arrival_day")
        .agg(
            col("arrival_day")
            .cast("string")
            .isin(expired_days)
            .eqNullSafe(True)
            .alias("expired"),
            count_if(~col("is_after")).alias("rows_before"),
            count_if("is_after").alias("rows_after"),
            count_distinct("machine_id").alias("machines_after"),
        )
    )
    table.discard_superseded(versions_kept=1)
    return report_df


class KeyedArchive:
    """Readings deduplicated by ``record_id``, with a side table for readings without an id.

    Conflicts are resolved by latest ``processing_timestamp``, then archive over log, then highest
    temperature and machine id. In addition to the 23 reading fields, each row stores its source
    (``from_log``) and the maximum number of versions of its id received from each source in a
    single call (``archive_versions`` and ``log_versions``).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.readings = open_archive_table(spark, f"{path}/readings")
        self.without_id = VersionedTable(spark, f"{path}/without-id")

    def store(self, readings: DataFrame, wanted: DataFrame | None = None) -> list[str]:
        """Initialize the table from archived readings and list partitions with ids in ``wanted``.

        The lookup ids are aggregated together with the readings to avoid a separate table scan.
        """
        null_log_position = {column: lit(None).cast("long") for column in LOG_POSITION}
        self.without_id.replace(
            readings.filter(~present("record_id")).withColumns(null_log_position)
        )
        if wanted is None:
            self.readings.replace(
                _select_latest_versions(_to_merge_candidates(readings, from_log=False))
            )
            return []

        archived_df = readings.withColumn("from_log", lit(False))
        combined_df = archived_df.unionByName(
            wanted.select("record_id"), allowMissingColumns=True
        )
        grouped_df = _select_latest_versions(
            _to_merge_candidates(combined_df, combined_df.from_log),
            is_wanted=bool_or(~_is_record_version()),
        )
        observation = Observation()
        latest_df = grouped_df.filter(_is_record_version()).observe(
            observation, self._days_where(col("is_wanted"))
        )
        self.readings.replace(latest_df.drop("is_wanted"))
        # Spark optimizes the observation away if the plan turns out to be empty.
        return sorted(observation.get["days"]) if self.readings.days() else []

    def merge_log(
        self, records: DataFrame, store_first: DataFrame | None = None
    ) -> None:
        """Idempotently upsert one topic's log records.

        Only partitions matching an incoming id or arrival date are rewritten, and only rows with
        matching ids are compared. Finding those rows requires a full table scan, unless this call
        initializes the table from the readings in ``store_first``.
        """
        decoded_df, log_days, id_bytes = self._decoded(records)
        incoming_df = _to_merge_candidates(decoded_df, from_log=True)
        days_to_scan = (
            None if store_first is None else self.store(store_first, wanted=incoming_df)
        )

        existing_null_id_df = self.without_id.read()
        null_id_df = decoded_df.filter(~present("record_id"))
        new_null_id_df = null_id_df.join(
            existing_null_id_df, list(LOG_POSITION), "left_anti"
        )
        self.without_id.append(new_null_id_df.select(existing_null_id_df.columns))

        existing_df = self.readings.read(days_to_scan)
        matched_df = checkpointed(
            semi_join(existing_df, incoming_df, "record_id", key_bytes=id_bytes)
        )
        versions_df = incoming_df.unionByName(matched_df, allowMissingColumns=True)
        affected_days = log_days | self.readings.days_of(matched_df)
        if affected_days:
            matched_ids_df = broadcast_if_small(matched_df.select("record_id"))
            unmatched_df = self.readings.read(affected_days).join(
                matched_ids_df, "record_id", "left_anti"
            )
            merged_df = _select_latest_versions(versions_df).unionByName(
                unmatched_df, allowMissingColumns=True
            )
            self.readings.replace_days(merged_df, affected_days)

    def _decoded(self, records: DataFrame) -> tuple[DataFrame, set[str], int]:
        """Decode records, collecting keyed rows' arrival dates and id bytes in the same pass."""
        has_id = present("record_id")
        observation = Observation()
        id_bytes = when(has_id, octet_length(to_json(struct("record_id"))))
        aggregates = self._days_where(has_id), F.sum(id_bytes).alias("id_bytes")
        decoded_df = checkpointed(
            decode(records, keep=LOG_POSITION).observe(observation, *aggregates)
        )
        return (
            decoded_df,
            set(observation.get["days"]),
            observation.get["id_bytes"] or 0,
        )

    def _days_where(self, condition: Column) -> Column:
        return collect_set(when(condition, self.readings.day)).alias("days")


def _arrival_day() -> Column:
    return utc_day("processing_timestamp").alias("arrival_day")


def _to_merge_candidates(readings: DataFrame, from_log: bool | Column) -> DataFrame:
    return readings.filter(present("record_id")).select(
        *READING_FIELDS,
        lit(from_log).alias("from_log"),
        *[
            lit(None).cast("long").alias(name)
            for name in ("archive_versions", "log_versions")
        ],
    )


def _is_record_version() -> Column:
    """Return false for id-only lookup rows, which are grouped but never selected or counted."""
    return present("from_log")


def _select_latest_versions(versions: DataFrame, **aggregates: Column) -> DataFrame:
    from_log = col("from_log")
    is_stored = present("archive_versions")
    sort_key = struct(
        "processing_timestamp", ~from_log, "temperature", "machine_id", is_stored
    )
    source_filters = {"archive_versions": ~from_log, "log_versions": from_log}
    fields = [name for name in READING_FIELDS if name != "record_id"]
    return (
        versions.groupBy("record_id")
        .agg(
            max_by(
                struct(*fields, from_log), when(_is_record_version(), sort_key)
            ).alias("winner"),
            *[
                greatest(F.max(name), count_if(source_filter & ~is_stored)).alias(name)
                for name, source_filter in source_filters.items()
            ],
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .select("*", "winner.*")
        .select(*READING_FIELDS, from_log, *source_filters, *aggregates)
    )
