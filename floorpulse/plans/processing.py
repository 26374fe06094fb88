"""Queries that run the stream processor over the retained log."""

from pyspark.sql import DataFrame, SparkSession

from floorpulse.functions.epochs import MINUTE
from floorpulse.jobs.archive import open_archive_table
from floorpulse.operators.audits import reconcile_outputs
from floorpulse.operators.decode import flatten_gps
from floorpulse.plans import sql_parts as sql
from floorpulse.plans.inputs import open_message_log
from floorpulse.sources.sinks import parquet_sink
from floorpulse.sources.storage import new_run_folder
from floorpulse.streaming.chains import archive_log
from floorpulse.streaming.lifecycle import StreamGroup
from floorpulse.streaming.processor import Processor


def stream_machine_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table of finalized five-minute metrics per machine and location.

    Dashboards read this table. Each window is written once, when the ten-minute watermark passes
    its end. Missing measurements are treated as zero.
    """
    folder = new_run_folder(spark, "machine-metrics")
    _build_processor(
        data_dir, folder, metrics_sink=parquet_sink(f"{folder}/metrics")
    ).run(spark)
    return spark.read.parquet(f"{folder}/metrics")


STREAM_MACHINE_METRICS_SQL = sql.closed_window_metrics_sql(sql.decoded())


def live_log_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job as a long-running stream, and stop it once it has caught up.

    ``python -m floorpulse process --continuous`` runs the same job from Kafka to BigQuery.
    """
    folder = new_run_folder(spark, "live-metrics")
    sink = parquet_sink(f"{folder}/metrics")
    with StreamGroup(spark, continuous=True) as group:
        _build_processor(
            data_dir, folder, metrics_sink=sink, write_every="0 seconds"
        ).start_in(group)
        group.queries["metrics"].processAllAvailable()
    return spark.read.parquet(f"{folder}/metrics")


LIVE_LOG_TO_WAREHOUSE_SQL = STREAM_MACHINE_METRICS_SQL


def stream_deduplicated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream finalized five-minute metrics, deduplicating redelivered readings.

    The bridge assigns a new ID to each delivery, so the deduplication key is machine, timestamp,
    location and measurements instead.
    """
    folder = new_run_folder(spark, "deduplicated-metrics")
    sink = parquet_sink(f"{folder}/metrics")
    _build_processor(data_dir, folder, metrics_sink=sink, deduplicate=True).run(spark)
    return spark.read.parquet(f"{folder}/metrics")


STREAM_DEDUPLICATED_METRICS_SQL = sql.closed_window_metrics_sql(
    f"""(SELECT DISTINCT machine_id, timestamp, location,
                         temperature, vibration, power_consumption_kw, defect_count
         FROM {sql.decoded()} WHERE timestamp > 0)"""
)


def stream_clock_guarded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream finalized five-minute metrics, preventing clock skew from closing windows early.

    Readings timestamped more than five minutes after their log time go to a separate table.
    """
    folder = new_run_folder(spark, "guarded-metrics")
    _build_processor(
        data_dir,
        folder,
        metrics_sink=parquet_sink(f"{folder}/metrics"),
        max_lead_seconds=5 * MINUTE,
        ahead_sink=parquet_sink(f"{folder}/ahead"),
    ).run(spark)
    return spark.read.parquet(f"{folder}/metrics")


STREAM_CLOCK_GUARDED_METRICS_SQL = sql.closed_window_metrics_sql(
    f"(SELECT * FROM {sql.decoded()} WHERE timestamp <= floor(epoch(log_time)) + 300)"
)


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table of cleaned readings, printing three rows per micro-batch.

    Each record produces one row, keyed by log partition and offset. Malformed records have
    zero-filled measurements and nulls in the other reading fields.
    """
    folder = new_run_folder(spark, "clean-readings")
    sink = parquet_sink(f"{folder}/readings")
    _build_processor(data_dir, folder, readings_sink=sink, preview=True).run(spark)
    return flatten_gps(spark.read.parquet(f"{folder}/readings"))


STREAM_CLEAN_READINGS_SQL = f"""
    SELECT log_partition, log_offset, {sql.cleaned_columns()} FROM {sql.decoded()}"""


def stream_log_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an archive of raw readings, partitioned by arrival date.

    The archive persists beyond log retention and is the source for backfills, reports and models.
    """
    folder = new_run_folder(spark, "streamed-archive")
    table = open_archive_table(spark, f"{folder}/table")
    archive_log(spark, open_message_log(data_dir), table, f"{folder}/checkpoint")
    return flatten_gps(table.read())


STREAM_LOG_TO_ARCHIVE_SQL = f"SELECT {sql.FLAT_READING_COLUMNS} FROM {sql.decoded()}"


def run_processor_both_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both cleaned readings and metrics, and reconcile their record counts.

    The result has one row per machine, showing that each cleaned reading has no valid timestamp,
    is pending in an open window or is counted in the metrics.
    """
    folder = new_run_folder(spark, "both-outputs")
    readings_path = f"{folder}/readings"
    metrics_path = f"{folder}/metrics"
    sinks = {
        "readings_sink": parquet_sink(readings_path),
        "metrics_sink": parquet_sink(metrics_path),
    }
    _build_processor(data_dir, folder, **sinks).run(spark)
    return reconcile_outputs(
        spark.read.parquet(readings_path), spark.read.parquet(metrics_path)
    )


RUN_PROCESSOR_BOTH_OUTPUTS_SQL = f"""
    WITH placed AS (
        SELECT machine_id, location, {sql.floor_epoch("timestamp", 300)} + 300 AS window_end,
               CASE WHEN timestamp IS NULL OR timestamp < 0 THEN 'timeless'
                    WHEN window_end > max(timestamp) OVER () - 600 THEN 'open'
                    ELSE 'counted' END AS fate
        FROM {sql.decoded()})
    SELECT machine_id, count(*) AS cleaned_rows,
           count(*) FILTER (fate = 'timeless') AS timeless_rows,
           count(*) FILTER (fate = 'open') AS open_rows,
           count(DISTINCT (window_end, location)) FILTER (fate = 'counted') AS window_rows,
           count(*) FILTER (fate = 'counted') AS counted_rows
    FROM placed GROUP BY ALL"""


def _build_processor(data_dir: str, folder: str, **options) -> Processor:
    return Processor(
        open_message_log(data_dir), f"{folder}/checkpoint", start="earliest", **options
    )
