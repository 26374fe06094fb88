"""Input readers shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from floorpulse.operators.positions import filter_by_topic
from floorpulse.sources.logs import FileLog
from floorpulse.sources.tables import read_table, stream_table, table_path


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived readings, which are decoded but not cleaned."""
    return read_table(spark, data_dir, "sensor_readings")


def open_message_log(data_dir: str) -> FileLog:
    """Open the retained message log."""
    return FileLog(table_path(data_dir, "log_records"))


def read_topic_records(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read log records from the readings topic as a batch or streaming DataFrame."""
    return filter_by_topic(
        (stream_table if streaming else read_table)(spark, data_dir, "log_records")
    )


def read_device_deliveries(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read broker deliveries as a batch or streaming DataFrame."""
    return (stream_table if streaming else read_table)(
        spark, data_dir, "device_messages"
    )
