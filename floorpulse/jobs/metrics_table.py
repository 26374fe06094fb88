"""Batch maintenance of the metrics table: backfills from the archive and late-record merges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_seconds

from floorpulse.functions.epochs import slot, utc_day
from floorpulse.functions.readings import present
from floorpulse.operators.decode import decode
from floorpulse.operators.metrics import (
    METRIC_FIELDS,
    METRIC_KEYS,
    metric_merge_aggregates,
    window_metrics,
)
from floorpulse.operators.skew import broadcast_if_small, anti_join
from floorpulse.schema import LOG_POSITION, WINDOW_SECONDS
from floorpulse.sources.storage import checkpointed
from floorpulse.sources.versioned import VersionedTable

_LATE_RECORDS_PROGRESS_KEY = "late-records"


def open_window_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a window metrics table partitioned by the UTC date of ``window_start``."""
    return VersionedTable(spark, path, utc_day(unix_seconds("window_start")))


def merge_metrics(
    table: VersionedTable,
    new_metrics: DataFrame,
    progress: dict[str, int],
    keys: Sequence[str] = METRIC_KEYS,
    sum_columns: Sequence[str] = (),
) -> None:
    """Merge metric rows into a table, as if all their readings had been aggregated together.

    Only affected partitions are rewritten, and only affected windows are re-aggregated.
    ``sum_columns`` lists additional columns to sum. ``progress`` is committed with the rows.
    """
    if not table.exists():
        table.replace(new_metrics, progress)
        return
    new_metrics = checkpointed(new_metrics)
    existing_df = table.read(table.days_of(new_metrics))
    join_key = struct("window_start", *keys)
    affected_keys_df = broadcast_if_small(new_metrics.select(join_key.alias("touched")))
    join_condition = join_key == col("touched")
    merged_df = (
        existing_df.join(affected_keys_df, join_condition, "left_semi")
        .unionByName(new_metrics)
        .groupBy("window_start", "window_end", *keys)
        .agg(
            *metric_merge_aggregates(),
            *[F.sum(name).alias(name) for name in sum_columns],
        )
    )
    unmatched_df = existing_df.join(affected_keys_df, join_condition, "left_anti")
    table.replace_days(merged_df.unionByName(unmatched_df), progress=progress)


class MetricsTable:
    """Window metrics partitioned by the UTC date of ``window_start``.

    ``added_records`` counts the readings merged into a row since its last backfill.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = WINDOW_SECONDS,
        keys: Sequence[str] = METRIC_KEYS,
    ):
        self.window_seconds = window_seconds
        self.keys = tuple(keys)
        self.windows = open_window_table(spark, f"{path}/windows")
        window_day = utc_day(slot("timestamp", window_seconds) * window_seconds)
        self._ledger = VersionedTable(spark, f"{path}/merged-records", window_day)

    def read(self) -> DataFrame:
        """Return the current metrics."""
        return self.windows.read()

    def backfill(self, readings: DataFrame) -> None:
        """Recompute and overwrite only the partitions covered by the readings.

        Unlike in streaming, no reading is dropped as late and no window stays open. Ledger entries
        for those partitions are cleared, so records missing from the readings can be merged again.
        """
        metrics_df = self._metrics(readings).withColumn(
            "added_records", lit(0).cast("long")
        )
        last_load_id = self._ledger.progress(_LATE_RECORDS_PROGRESS_KEY)
        days = self._ledger.days_of(readings) if self._ledger.days() else ()
        self.windows.replace_days(
            metrics_df, progress=dict.fromkeys(days, last_load_id)
        )
        self._forget_backfilled()

    def merge_late(self, records: DataFrame, archive: DataFrame) -> None:
        """Merge one topic's late log records, skipping any whose ``record_id`` is in the archive.

        Records are first appended to a ledger under a load id, and the metrics table tracks the
        last load applied. Each record is therefore counted exactly once, even if it is replayed or
        the job fails between the two steps. Deduplication reads only the affected ledger partitions.
        """
        self._forget_backfilled()
        last_load_id = self._ledger.progress(_LATE_RECORDS_PROGRESS_KEY)
        applied_load_id = self.windows.progress(_LATE_RECORDS_PROGRESS_KEY)
        progress = {_LATE_RECORDS_PROGRESS_KEY: last_load_id + 1}
        pending_df = checkpointed(
            self._unseen(records, archive).withColumn("load", lit(last_load_id + 1))
        )
        self._ledger.append(pending_df, progress)
        if applied_load_id < last_load_id:
            pending_df = self._ledger.read().filter(col("load") > applied_load_id)
        new_metrics_df = self._metrics(pending_df).withColumn(
            "added_records", col("record_count")
        )
        merge_metrics(
            self.windows, new_metrics_df, progress, self.keys, ["added_records"]
        )

    def _metrics(self, readings: DataFrame) -> DataFrame:
        return window_metrics(readings, self.window_seconds, self.keys)

    def _forget_backfilled(self) -> None:
        """Drop ledger partitions that have been backfilled since the last load.

        A backfill commits a marker with its rows, so the next job can finish a failed cleanup.
        """
        backfill_markers = self.windows.all_progress()
        last_load_id = self._ledger.progress(_LATE_RECORDS_PROGRESS_KEY)
        stale_days = [
            day
            for day in self._ledger.days()
            if backfill_markers.get(day) == last_load_id
        ]
        if stale_days:
            self._ledger.drop_days(stale_days)

    def _unseen(self, records: DataFrame, archive: DataFrame) -> DataFrame:
        fields = dict.fromkeys([*METRIC_FIELDS, *self.keys, "record_id"])
        readings_df = decode(records, fields, keep=LOG_POSITION).filter(
            present("timestamp")
        )
        if self._ledger.days():
            readings_df = checkpointed(readings_df)
            ledger_df = self._ledger.read(self._ledger.days_of(readings_df))
            readings_df = readings_df.join(ledger_df, list(LOG_POSITION), "left_anti")
        return anti_join(readings_df, archive, "record_id")
