"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floorpulse import schema
from floorpulse.sources.storage import Folder

TABLE_SCHEMAS = {
    "sensor_readings": schema.READING_SCHEMA,
    "log_records": schema.LOG_SCHEMA,
    "device_messages": schema.DELIVERY_SCHEMA,
    "offset_commits": schema.COMMIT_SCHEMA,
    "topic_subscriptions": schema.SUBSCRIPTION_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream. Files present at startup are processed in one micro-batch."""
    return stream_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def stream_parquet(
    spark: SparkSession, path: str, columns: StructType, **options
) -> DataFrame:
    """Stream a Parquet folder or a single file. ``options`` are passed to the file source."""
    if Folder(spark, path).is_file():
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return spark.readStream.schema(columns).options(**options).parquet(path)
