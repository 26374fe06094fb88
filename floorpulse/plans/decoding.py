"""Queries that decode, clean and encode messages in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from floorpulse.operators import clean, decode
from floorpulse.plans import sql_parts as sql
from floorpulse.plans.inputs import read_archive, read_topic_records
from floorpulse.schema import EPOCH_FIELDS, LOG_POSITION, READING_FIELDS
from floorpulse.sources.logs import FileLog
from floorpulse.sources.storage import new_run_folder, materialize_parquet


def decode_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the readings topic into typed columns, with nulls for malformed records.

    No defaults are applied and no rows are dropped, so the result reflects what the devices sent.
    """
    readings = decode.decode(read_topic_records(spark, data_dir), keep=LOG_POSITION)
    return decode.flatten_gps(decode.with_event_time(readings))


DECODE_LOG_RECORDS_SQL = f"""
    SELECT log_partition, log_offset, {sql.FLAT_READING_COLUMNS},
           {sql.epoch_to_timestamp("timestamp")} AS event_time
    FROM {sql.decoded()}"""


def decode_wide_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode timestamp fields as 64-bit epochs to preserve dates after 2038.

    ``wide_fields`` counts the fields in each record that overflow the default 32-bit decoding.
    """
    return decode.decode_wide_timestamps(read_topic_records(spark, data_dir))


_WIDE_INSTANTS = ", ".join(
    f"if({field} BETWEEN -2208988800 AND 253402300799, {sql.epoch_to_timestamp(field)}, NULL) AS {name}"
    for field, name in EPOCH_FIELDS.items()
)
_WIDE_COUNT = " + ".join(
    f"CAST(TRY_CAST({field} AS INT) IS DISTINCT FROM {field} AS INT)"
    for field in EPOCH_FIELDS
)
DECODE_WIDE_EPOCHS_SQL = f"""
    SELECT log_partition, log_offset, machine_id, timestamp AS event_epoch,
           {_WIDE_INSTANTS}, {_WIDE_COUNT} AS wide_fields
    FROM {sql.decoded(wide_epochs=True)}"""


def clean_archive_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archive as the ``machine_data`` view, clean it with SQL and write the result.

    Uses the same rules as the stream, so historical and live readings can be queried consistently.
    """
    cleaned_df = clean.run_sql(read_archive(spark, data_dir))
    return decode.flatten_gps(
        materialize_parquet(cleaned_df, new_run_folder(spark, "cleaned-readings"))
    )


CLEANED_ARCHIVE_SQL = f"""
    SELECT {sql.cleaned_columns()}
    FROM (SELECT *, gps_coordinates['lat'] AS gps_lat, gps_coordinates['lon'] AS gps_lon
          FROM sensor_readings)"""


def republish_readings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into a log as JSON, then read back and summarize each message.

    Use this to backfill a new consumer. Each message round-trips to its exact source row.
    """
    log = FileLog(new_run_folder(spark, "republished-log"))
    log.append(decode.encode(read_archive(spark, data_dir)))
    return decode.decode(log.read(spark), keep=["topic", "log_value"]).select(
        col("topic").alias("target_topic"),
        "record_id",
        "machine_id",
        "timestamp",
        sum(isnull(field).cast("int") for field in READING_FIELDS).alias("null_fields"),
        col("log_value").cast("string").alias("message"),
    )
