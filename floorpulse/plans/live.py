"""Streaming queries for live views, sessions and alerts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from floorpulse.models import condition
from floorpulse.models.linear import LinearModel
from floorpulse.models.store import load_model, save_model
from floorpulse.operators.decode import decode
from floorpulse.plans import sql_parts as sql
from floorpulse.plans.inputs import read_archive, read_topic_records
from floorpulse.schema import CONDITION_SENSORS, LOG_POSITION
from floorpulse.sources.sinks import parquet_sink
from floorpulse.sources.storage import new_run_folder
from floorpulse.sources.tables import stream_table
from floorpulse.sources.versioned import VersionedTable
from floorpulse.streaming import baselines, sessions, windows
from floorpulse.streaming.adaptive import MODEL_FIELDS, AdaptiveAnomalyModel
from floorpulse.streaming.alarms import overheat_alarm_writer
from floorpulse.streaming.escalations import escalation_writer
from floorpulse.streaming.heavy_hitters import heavy_hitters_writer
from floorpulse.streaming.lifecycle import run_stream

_KEPT = """kept AS (
    SELECT *, CAST(timestamp AS BIGINT) AS t, max(timestamp) OVER () - 600 AS horizon
    FROM sensor_readings WHERE machine_id IS NOT NULL AND timestamp > 0)"""


def stream_sliding_location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-location metrics over 15-minute windows that slide every 5 minutes.

    Each closed window has reading, machine and error counts, plus aggregates of in-range
    temperature and vibration values.
    """
    readings = stream_table(spark, data_dir, "sensor_readings")
    return _run_stream_to_table(
        windows.sliding_location_metrics(readings), "sliding-metrics"
    )


STREAM_SLIDING_LOCATION_METRICS_SQL = f"""
    SELECT {sql.epoch_to_timestamp("opens")} AS window_start, {sql.epoch_to_timestamp("opens + 900")} AS window_end,
           location, count(*) AS record_count, count(DISTINCT machine_id) AS machine_count,
           count(*) FILTER (error_code <> '') AS error_count,
           avg(temperature) FILTER ({sql.normal("temperature")}) AS avg_temperature,
           max(vibration) FILTER ({sql.normal("vibration")}) AS max_vibration
    FROM (SELECT *, {sql.floor_epoch("timestamp", 300)} - unnest([0, 300, 600]) AS opens
          FROM sensor_readings WHERE timestamp > 0)
    WHERE opens + 900 <= (SELECT max(timestamp) - 600 FROM sensor_readings) GROUP BY ALL"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's readings with a ten-minute inactivity gap.

    Each session is written once it closes, with its error, unit and defect totals.
    """
    sessions_df = sessions.reporting_sessions(
        stream_table(spark, data_dir, "sensor_readings")
    )
    return _run_stream_to_table(sessions_df, "sessions", sessions.SESSION_SETTINGS)


STREAM_REPORTING_SESSIONS_SQL = f"""
    WITH {_KEPT}
    SELECT s.machine_id, {sql.epoch_to_timestamp("first_t")} AS session_start,
           {sql.epoch_to_timestamp("last_t + 600")} AS session_end, count(*) AS record_count,
           count(*) FILTER (error_code <> '') AS error_count,
           CAST(sum(coalesce(production_count, 0)) AS BIGINT) AS total_units,
           CAST(sum(coalesce(defect_count, 0)) AS BIGINT) AS total_defects
    FROM {sql.find_runs(sql.points("true", "timestamp > 0"), 600)} AS s
    JOIN kept ON kept.machine_id = s.machine_id AND t BETWEEN first_t AND last_t
    WHERE last_t + 600 <= horizon GROUP BY ALL"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a machine sends no readings for six hours.

    The alert fires without waiting for the machine's next message, which may never arrive.
    """
    alerts_df = sessions.silence_alerts(
        stream_table(spark, data_dir, "sensor_readings")
    )
    return _run_stream_to_table(alerts_df, "silence-alerts", sessions.SESSION_SETTINGS)


STREAM_SILENCE_ALERTS_SQL = f"""
    WITH {_KEPT}
    SELECT machine_id, {sql.epoch_to_timestamp("t")} AS last_seen_at, {sql.epoch_to_timestamp("t + 21600")} AS alert_at,
           max(location) AS location
    FROM kept GROUP BY machine_id, t, horizon
    QUALIFY t + 21600 < least(horizon, lead(t) OVER (PARTITION BY machine_id ORDER BY t))"""


def stream_overheat_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise overheat alarms at 85 degrees and clear them at 75.

    The hysteresis prevents alarms from flapping when the temperature fluctuates.
    """
    readings = stream_table(spark, data_dir, "sensor_readings")
    return _run_stateful_writer(overheat_alarm_writer, readings, "overheat-alarms")


STREAM_OVERHEAT_ALARMS_SQL = f"""
    WITH settled AS (
        SELECT *, value >= 85 AS hot
        FROM {sql.points("temperature", "timestamp > 0 AND isfinite(temperature)")}
        QUALIFY t < max(t) OVER () - 600),
    changes AS (
        SELECT * FROM settled WHERE hot OR value <= 75
        QUALIFY hot <> lag(hot, 1, false) OVER (PARTITION BY machine_id ORDER BY t))
    SELECT machine_id, {sql.epoch_to_timestamp("t")} AS event_time,
           if(hot, 'raised', 'cleared') AS transition, value AS temperature,
           if(hot, NULL, t - lag(t) OVER (PARTITION BY machine_id ORDER BY t)) AS alarm_seconds
    FROM changes"""


def stream_errors_to_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each error to the machine's maintenance requests in the following 30 minutes.

    Distinguishes errors that escalate from transient ones.
    """
    readings = stream_table(spark, data_dir, "sensor_readings")
    return _run_stateful_writer(escalation_writer, readings, "escalations")


STREAM_ERRORS_TO_MAINTENANCE_SQL = f"""
    WITH {_KEPT},
    errors AS (
        SELECT DISTINCT machine_id, t, error_code FROM kept
        WHERE error_code <> '' AND t + 1800 < horizon),
    requests AS (SELECT DISTINCT machine_id, t FROM kept WHERE status = 'maintenance_required')
    SELECT e.machine_id, {sql.epoch_to_timestamp("e.t")} AS error_at, error_code,
           count(r.t) AS request_count, {sql.epoch_to_timestamp("min(r.t)")} AS first_request_at
    FROM errors AS e LEFT JOIN requests AS r
      ON r.machine_id = e.machine_id AND r.t BETWEEN e.t + 1 AND e.t + 1800
    GROUP BY ALL"""


def stream_baseline_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag log records that deviate from their vibration baseline or have no baseline.

    Baselines are computed from the archive for each machine and status.
    """
    readings = _stream_log_readings(spark, data_dir, baselines.BASELINE_FIELDS)
    baselines_df = baselines.vibration_baselines(read_archive(spark, data_dir))
    return _run_stream_to_table(
        baselines.baseline_deviations(readings, baselines_df), "deviations"
    )


STREAM_BASELINE_DEVIATIONS_SQL = f"""
    WITH baselines AS (
        SELECT machine_id, status, avg(vibration) AS baseline_mean,
               stddev_samp(vibration) AS deviation
        FROM sensor_readings WHERE {sql.normal("vibration")}
        GROUP BY ALL HAVING count(*) >= 30 AND deviation >= 0.01)
    SELECT log_partition, log_offset, machine_id, status, vibration, baseline_mean,
           (vibration - baseline_mean) / deviation AS z_score,
           CASE WHEN z_score IS NULL THEN 'no_baseline'
                WHEN z_score > 3 THEN 'high' WHEN z_score < -3 THEN 'low' END AS finding
    FROM {sql.decoded()} LEFT JOIN baselines USING (machine_id, status)
    WHERE machine_id IS NOT NULL AND status IS NOT NULL AND {sql.normal("vibration")}
      AND finding IS NOT NULL"""


def stream_score_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a condition model on the archive, save it and use it to score the log stream.

    The score is the probability that a reading requests maintenance, given its sensor values.
    """
    model_path = new_run_folder(spark, "condition-model")
    save_model(
        spark,
        condition.fit_maintenance_score(read_archive(spark, data_dir)),
        model_path,
    )
    readings = _stream_log_readings(
        spark, data_dir, ("machine_id", "status", *CONDITION_SENSORS)
    )
    model = LinearModel(**load_model(spark, model_path))
    scored_df = condition.with_maintenance_score(
        readings.dropna(subset="machine_id"), model
    )
    return _run_stream_to_table(
        scored_df.select(*LOG_POSITION, "machine_id", "label", "score"), "scores"
    )


def approx_chattiest_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: machines that send at least 2% of the log's records.

    State size is fixed regardless of fleet size, so counts are approximate, with an error of up
    to 0.5% of the total record count.
    """
    folder = new_run_folder(spark, "chattiest-machines")
    table = VersionedTable(spark, f"{folder}/table")
    writer = heavy_hitters_writer(
        _stream_log_readings(spark, data_dir, ["machine_id"]), table
    )
    run_stream(spark, writer, f"{folder}/checkpoint")
    return table.read()


def stream_adaptive_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each machine's five-minute windows with an anomaly model trained online.

    The model adapts to drift from wear, repairs and relocation, which makes a fixed baseline stale.
    """
    readings = _stream_log_readings(spark, data_dir, MODEL_FIELDS)
    return _run_stateful_writer(
        AdaptiveAnomalyModel().writer, readings, "adaptive-scores"
    )


def _stream_log_readings(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    return decode(
        read_topic_records(spark, data_dir, streaming=True), fields, LOG_POSITION
    )


def _run_stream_to_table(
    df: DataFrame, name: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a streaming DataFrame to a new Parquet table and return the table's contents."""
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    writer = parquet_sink(f"{folder}/table").writer(df)
    run_stream(spark, writer, f"{folder}/checkpoint", settings=settings)
    return spark.read.schema(df.schema).parquet(f"{folder}/table")


def _run_stateful_writer(
    make_writer: Callable, readings: DataFrame, name: str
) -> DataFrame:
    """Run a stream writer with new output and state tables and return the output."""
    spark = readings.sparkSession
    folder = new_run_folder(spark, name)
    output_table = VersionedTable(spark, f"{folder}/table")
    state_table = VersionedTable(spark, f"{folder}/checkpoint/carried")
    run_stream(
        spark, make_writer(readings, output_table, state_table), f"{folder}/checkpoint"
    )
    return output_table.read()
