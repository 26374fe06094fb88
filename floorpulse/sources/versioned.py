"""Versioned Parquet tables with atomic commits, for jobs that overwrite their own input.

Spark's overwrite mode deletes old files before the new ones are in place, so a failure loses
data. Here every write goes to a new folder and is committed by a numbered manifest listing the
folders that make up the table. Until the manifest is published, readers see the previous version.
"""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from floorpulse.sources.storage import TrackedFolder

UNDATED_PARTITION = "undated"
_PARTITION_COLUMN = "table_day"


@dataclass
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    @property
    def entries(self) -> set[str]:
        return {folder for folders in self.folders.values() for folder in folders}


class VersionedTable:
    """A single-writer, multi-reader table, optionally partitioned by date.

    Each write can record ``progress``, such as a streaming batch ID. It is committed atomically
    with the data, so a retried job can tell what it has already written.
    """

    def __init__(self, spark: SparkSession, path: str, day: Column | None = None):
        self._spark = spark
        self._root = TrackedFolder(spark, path)
        self._dated = day is not None
        date = day.cast("string") if self._dated else lit(None)
        self._day = coalesce(date, lit(UNDATED_PARTITION))

    @property
    def day(self) -> Column:
        """The partition expression, with values in the same format as ``days``."""
        return self._day

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._current().schema is not None

    def progress(self, writer_id: str) -> int:
        """Return the last progress value committed by a writer, or -1 if there is none."""
        return self.all_progress().get(writer_id, -1)

    def all_progress(self) -> dict[str, int]:
        """Return the last progress value committed by each writer."""
        return self._current().progress

    def days(self) -> list[str]:
        """List the partitions as ISO dates, plus ``UNDATED_PARTITION`` if any row has no date."""
        return sorted(self._current().folders)

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {day for (day,) in df.select(self._day).distinct().collect()}

    def footprint(self) -> dict[str, tuple[int, int]]:
        """Return the file count and size in bytes of each partition."""
        return {
            day: (
                sum(len(self._root.names(folder)) for folder in folders),
                sum(self._root.size(folder) for folder in folders),
            )
            for day, folders in self._current().folders.items()
        }

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only ``days``. Later writes don't affect it."""
        return self._read(self._current(), days)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        base = self._current()
        if base.schema is None:
            self._commit(base, {}, schema.jsonValue(), None)

    def append(self, df: DataFrame, progress: dict[str, int] | None = None) -> None:
        """Append rows without a shuffle. Table maintenance may run concurrently."""
        base = self._current()
        written = self._write(df, rebalance=False)
        latest = self._current()
        # Rebase only if progress is unchanged; otherwise another writer may have added these rows.
        base = latest if latest.progress == base.progress else base
        updated = {
            day: base.folders.get(day, []) + added for day, added in written.items()
        }
        self._commit(base, base.folders | updated, df.schema.jsonValue(), progress)

    def rewrite_days(self, days: Collection[str]) -> None:
        """Compact the given partitions into large files, preserving concurrent appends."""
        base = self._current()
        written = self._write(self._read(base, days), rebalance=True)
        replaced = {folder for day in days for folder in base.folders.get(day, [])}
        latest = self._current()
        base = latest if replaced <= latest.entries else base
        folders = {
            day: written.get(day, [])
            + [folder for folder in folders if folder not in replaced]
            for day, folders in base.folders.items()
        }
        self._commit(base, folders, base.schema, None)

    def replace(self, df: DataFrame, progress: dict[str, int] | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        base = self._current()
        self._commit(
            base, self._write(df, self._dated), df.schema.jsonValue(), progress
        )

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[str] = (),
        progress: dict[str, int] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``days``."""
        base = self._current()
        retained = {
            day: folders for day, folders in base.folders.items() if day not in days
        }
        written = self._write(df, rebalance=True)
        self._commit(base, retained | written, df.schema.jsonValue(), progress)

    def drop_days(self, days: Collection[str]) -> None:
        """Drop the given partitions in a metadata-only commit."""
        base = self._current()
        retained = {
            day: folders for day, folders in base.folders.items() if day not in days
        }
        self._commit(base, retained, base.schema, None)

    def discard_superseded(self, versions_kept: int = 10) -> None:
        """Vacuum files written by this instance that the latest versions don't reference."""
        names = self._root.names("versions")[-max(versions_kept, 1) :]
        in_use = {
            entry.rpartition("/")[0]
            for name in names
            for entry in self._load(name).entries
        }
        self._root.remove_owned(keep=in_use | {f"versions/{name}" for name in names})

    def unused_folders(self) -> list[str]:
        """List folders the current version doesn't reference, for the storage owner to delete."""
        stored = {
            f"data/{write_dir}/{name}"
            for write_dir in self._root.names("data")
            for name in self._root.names(f"data/{write_dir}")
        }
        return [
            f"{self._root.path}/{entry}"
            for entry in sorted(stored - self._current().entries)
        ]

    def _read(self, version: _Version, days: Collection[str] | None) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self._root.path}")
        paths = [
            f"{self._root.path}/{folder}"
            for day, folders in version.folders.items()
            if days is None or day in days
            for folder in folders
        ]
        return self._spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def _write(self, df: DataFrame, rebalance: bool) -> dict[str, list[str]]:
        folder = self._root.new_subfolder("data")
        output_df = df.withColumn(_PARTITION_COLUMN, self._day)
        if rebalance:
            # Unlike repartitioning by day, this splits a skewed partition across many tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._root.path}/{folder}"
        )
        return {
            name.partition("=")[2]: [f"{folder}/{name}"]
            for name in self._root.names(folder)
        }

    def _commit(
        self, base: _Version, folders: dict, schema: dict, progress: dict | None
    ) -> None:
        if self._current().number != base.number:
            raise RuntimeError(
                f"another writer has changed {self._root.path} meanwhile"
            )
        version = _Version(
            base.number + 1, schema, folders, base.progress | (progress or {})
        )
        self._root.publish_text(
            f"versions/{version.number:012d}.json", json.dumps(asdict(version))
        )

    def _current(self) -> _Version:
        names = self._root.names("versions")
        return self._load(names[-1]) if names else _Version()

    def _load(self, name: str) -> _Version:
        return _Version(**json.loads(self._root.read_text(f"versions/{name}")))
