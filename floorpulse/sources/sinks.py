"""Append-mode sinks for streaming queries."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class Sink:
    """A streaming sink's format and options. Options may hold secrets, so ``repr`` omits them."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an append-mode writer. The caller sets the checkpoint location and trigger."""
        return (
            df.writeStream.outputMode("append")
            .format(self.format)
            .options(**self.options)
        )


def parquet_sink(path: str, **options: str) -> Sink:
    """Create a Parquet sink. Spark's file sink metadata log commits each batch exactly once."""
    return Sink("parquet", {"path": path, **options})


def bigquery_sink(table: str, staging_bucket: str, **options: str) -> Sink:
    """A BigQuery table, ``project.dataset.table``, loaded through a staging bucket.

    The connector must be on Spark's class path. Further options go to it unchanged, among them
    ``credentialsFile``.
    """
    return Sink(
        "bigquery", {"table": table, "temporaryGcsBucket": staging_bucket, **options}
    )


def open_sink(
    uri: str,
    staging_bucket: str | None = None,
    options: Mapping[str, str] | None = None,
) -> Sink:
    """Return a BigQuery sink for ``bigquery://project.dataset.table``, otherwise a Parquet sink."""
    if not uri.startswith("bigquery://"):
        return parquet_sink(uri, **(options or {}))
    if not staging_bucket:
        raise ValueError(f"{uri} needs a staging bucket")
    return bigquery_sink(
        uri.removeprefix("bigquery://"), staging_bucket, **(options or {})
    )


def preview_writer(df: DataFrame, row_count: int = 3) -> DataStreamWriter:
    """Return a writer that prints the first rows of each micro-batch without truncation.

    Spark's console sink collects the entire batch on the driver just to print a few rows. This
    writer computes and fetches only the rows it shows.
    """
    return df.writeStream.foreachBatch(
        lambda batch_df, _: batch_df.show(row_count, truncate=False)
    )
