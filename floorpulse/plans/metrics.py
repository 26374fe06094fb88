"""Batch queries that compute, store, correct and roll up window metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from floorpulse.jobs.catch_up import catch_up, get_committed_offsets
from floorpulse.jobs.metrics_table import MetricsTable, open_window_table
from floorpulse.operators.decode import decode
from floorpulse.operators.metrics import METRIC_FIELDS, roll_up, window_metrics
from floorpulse.plans import sql_parts as sql
from floorpulse.plans.inputs import read_archive, read_topic_records
from floorpulse.sources.storage import new_run_folder
from floorpulse.sources.tables import read_table
from floorpulse.sources.versioned import VersionedTable


def machine_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute metrics directly from the retained log, including open windows.

    Nothing is written, so this is suitable for ad hoc analysis or validating the streaming output.
    """
    return window_metrics(decode(read_topic_records(spark, data_dir), METRIC_FIELDS))


MACHINE_WINDOW_METRICS_SQL = sql.all_window_metrics_sql(sql.decoded())


def backfill_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics table from the archive.

    The result includes late readings that the stream dropped and windows that it left open.
    """
    table = MetricsTable(spark, new_run_folder(spark, "metrics-table"))
    table.backfill(read_archive(spark, data_dir))
    return table.read().drop("added_records")


BACKFILL_WINDOW_METRICS_SQL = sql.all_window_metrics_sql("sensor_readings")


def window_metrics_skip_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute metrics from the archive, excluding missing values.

    Zero-filling would bias the means downward. Each row also includes the sample size of each mean.
    """
    return window_metrics(read_archive(spark, data_dir), skip_missing=True)


WINDOW_METRICS_SKIP_MISSING_SQL = f"""
    SELECT {sql.WINDOW_COLUMNS},
           avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
           max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
           avg(vibration) FILTER (isfinite(vibration)) AS avg_vibration,
           max(vibration) FILTER (isfinite(vibration)) AS max_vibration,
           avg(power_consumption_kw) FILTER (isfinite(power_consumption_kw)) AS avg_power,
           CAST(sum(defect_count) AS BIGINT) AS total_defects, count(*) AS record_count,
           count(*) FILTER (isfinite(temperature)) AS temperature_count,
           count(*) FILTER (isfinite(vibration)) AS vibration_count,
           count(*) FILTER (isfinite(power_consumption_kw)) AS power_count
    FROM sensor_readings WHERE timestamp IS NOT NULL GROUP BY ALL"""


def merge_late_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the metrics table, upsert from the log, and return each window's merge action.

    The stream never updates an emitted window, so this is how late records get counted. Records
    already in the archive are excluded.
    """
    readings = read_archive(spark, data_dir)
    table = MetricsTable(spark, new_run_folder(spark, "corrected-metrics"))
    table.backfill(readings)
    table.merge_late(read_topic_records(spark, data_dir), readings)
    added_count = col("added_records")
    action = when(added_count == 0, "kept").when(
        added_count == col("record_count"), "inserted"
    )
    return table.read().withColumn("action", action.otherwise("updated"))


MERGE_LATE_WINDOW_METRICS_SQL = f"""
    WITH readings AS (
        SELECT * FROM sensor_readings
        UNION ALL BY NAME
        SELECT *, true AS added FROM {sql.decoded()} ANTI JOIN sensor_readings USING (record_id))
    SELECT {sql.WINDOW_COLUMNS}, {sql.METRIC_COLUMNS}, count(added) AS added_records,
           CASE count(added) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted'
                             ELSE 'updated' END AS action
    FROM readings WHERE timestamp IS NOT NULL GROUP BY ALL"""


def rollup_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily metrics for machines, locations and the fleet, partitioned by grain.

    Means are weighted by each window's reading count.
    """
    rollups = roll_up(window_metrics(read_archive(spark, data_dir)))
    folder = new_run_folder(spark, "metric-summaries")
    rollups.write.partitionBy("grain").parquet(folder)
    return spark.read.schema(rollups.schema).parquet(folder).select(rollups.columns)


ROLLUP_WINDOW_METRICS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, '{scope}' AS scope,
           {sql.epoch_to_timestamp(sql.floor_epoch("timestamp", grain_seconds))} AS period_start,
           {machine_expr} AS machine_id, {location_expr} AS location, {sql.METRIC_COLUMNS}
    FROM sensor_readings WHERE timestamp IS NOT NULL GROUP BY ALL"""
    for grain, grain_seconds in (("hour", 3600), ("day", 86400))
    for scope, machine_expr, location_expr in (
        ("machine", "machine_id", "location"),
        ("location", "NULL", "location"),
        ("fleet", "NULL", "NULL"),
    )
)


def resume_from_commits(
    spark: SparkSession, data_dir: str, group_id: str = "metrics-writer"
) -> DataFrame:
    """Write metrics for a consumer group's unread records, then save its new offsets.

    This catches up a stalled consumer in a single batch, so no records are dropped as late.
    """
    folder = new_run_folder(spark, "catch-up")
    metrics_table = open_window_table(spark, f"{folder}/metrics")
    offsets_table = VersionedTable(spark, f"{folder}/positions")
    start_offsets = get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), group_id
    )
    catch_up(
        read_topic_records(spark, data_dir), start_offsets, metrics_table, offsets_table
    )
    return metrics_table.read()


_UNREAD_RECORDS = f"""(
    SELECT * FROM {sql.TOPIC_RECORDS} LEFT JOIN (
        SELECT log_partition, last(next_offset ORDER BY committed_at, commit_id) AS next_offset
        FROM offset_commits WHERE group_id = 'metrics-writer' AND topic = 'machine-data'
        GROUP BY ALL) USING (log_partition)
    WHERE next_offset IS NULL OR log_offset >= next_offset)"""
RESUME_FROM_COMMITS_SQL = sql.all_window_metrics_sql(sql.decoded(_UNREAD_RECORDS))
