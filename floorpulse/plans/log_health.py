"""Log health queries covering partitions, consumer lag and data loss."""

from pyspark.sql import DataFrame, SparkSession

from floorpulse.jobs.monitor import monitor_log
from floorpulse.operators import audits, consumers, log_inspection
from floorpulse.plans import sql_parts as sql
from floorpulse.plans.inputs import open_message_log, read_topic_records
from floorpulse.schema import READING_FIELDS
from floorpulse.sources.tables import read_table


def monitor_log_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log monitor and return the offset range of each topic partition.

    A stalled end offset means no new records are arriving. Also logs a sample of the readings
    topic.
    """
    return monitor_log(spark, open_message_log(data_dir)).partitions


MONITOR_LOG_TOPICS_SQL = f"""
    SELECT topic, log_partition, topic = 'machine-data' AS is_target,
           count(*) OVER (PARTITION BY topic) AS partition_count,
           min(log_offset) AS first_offset, max(log_offset) + 1 AS end_offset,
           count(*) AS record_count, {sql.to_utc_timestamp("max(log_time)")} AS last_log_time
    FROM log_records GROUP BY topic, log_partition"""


def sample_log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30 of the latest records across the partitions of the readings topic.

    Malformed records are included because they are often the ones being investigated.
    """
    return log_inspection.sample_latest_records(
        read_table(spark, data_dir, "log_records")
    )


SAMPLE_LOG_TAIL_SQL = f"""
    SELECT log_partition, log_offset,
           CAST(row_number() OVER (PARTITION BY log_partition ORDER BY log_offset DESC) AS INT)
               AS tail_rank,
           {sql.to_utc_timestamp("log_time")} AS log_time,
           octet_length(log_value) AS value_bytes, try(decode(log_value)) AS value_text
    FROM {sql.TOPIC_RECORDS} ORDER BY tail_rank, log_partition LIMIT 30"""


def first_decodable_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each partition's first decodable record and count the decode failures before it.

    A partition with no decodable records suggests that a producer is writing a different format.
    """
    return log_inspection.find_first_decodable_records(
        read_table(spark, data_dir, "log_records")
    )


FIRST_DECODABLE_RECORD_SQL = f"""
    WITH judged AS (
        SELECT *, min(log_offset) FILTER ({sql.is_valid_json("body")})
                      OVER (PARTITION BY topic, log_partition) AS found
        FROM (SELECT *, try(decode(log_value)) AS body FROM log_records))
    SELECT topic, log_partition, found AS log_offset,
           max(body) FILTER (log_offset = found) AS value_text,
           count(*) FILTER (found IS NULL OR log_offset < found) AS failed_before,
           log_partition IS NOT DISTINCT FROM min(log_partition) FILTER (found IS NOT NULL)
               OVER (PARTITION BY topic) AS is_topic_sample
    FROM judged GROUP BY topic, log_partition, found"""


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition.

    The timestamps on either side of a gap bound the period with lost or deleted records.
    """
    return log_inspection.find_offset_gaps(read_table(spark, data_dir, "log_records"))


LOG_OFFSET_GAPS_SQL = f"""
    SELECT topic, log_partition,
           lag(log_offset) OVER w + 1 AS first_missing, log_offset - 1 AS last_missing,
           log_offset - lag(log_offset) OVER w - 1 AS missing_count,
           {sql.to_utc_timestamp("lag(log_time) OVER w")} AS time_before, {sql.to_utc_timestamp("log_time")} AS time_after
    FROM log_records WINDOW w AS (PARTITION BY topic, log_partition ORDER BY log_offset)
    QUALIFY missing_count > 0"""


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly record counts, bytes, peak rate and skew for each partition.

    These metrics support capacity planning for the log and its consumers.
    """
    return log_inspection.hourly_throughput(read_table(spark, data_dir, "log_records"))


PARTITION_THROUGHPUT_SQL = f"""
    WITH sized AS (
        SELECT topic, log_partition, date_trunc('hour', {sql.to_utc_timestamp("log_time")}) AS hour_start,
               coalesce(octet_length(log_value), 0) AS bytes,
               count(*) OVER (PARTITION BY topic, log_partition, floor(epoch(log_time) / 60))
                   AS burst
        FROM log_records)
    SELECT topic, log_partition, hour_start, count(*) AS record_count,
           CAST(sum(bytes) AS BIGINT) AS total_bytes, max(bytes) AS max_bytes,
           max(burst) AS peak_per_minute,
           count(*) / sum(count(*)) OVER (PARTITION BY topic, hour_start) AS topic_share
    FROM sized GROUP BY topic, log_partition, hour_start"""


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag behind the log end offset.

    Returns one row per group and partition, flagging partitions with no commits and committed
    offsets that are out of range.
    """
    return consumers.compute_group_lag(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "log_records"),
    )


CONSUMER_GROUP_LAG_SQL = """
    WITH latest AS (
        SELECT group_id, topic, log_partition,
               last(next_offset ORDER BY committed_at, commit_id) AS next_offset
        FROM offset_commits GROUP BY ALL),
    wanted AS (
        SELECT group_id, topic, log_partition FROM latest
        UNION
        SELECT group_id, topic, r.log_partition FROM latest JOIN log_records AS r USING (topic))
    SELECT group_id, topic, log_partition, next_offset, max(log_offset) + 1 AS end_offset,
           if(end_offset < next_offset, 0, end_offset - next_offset) AS offset_lag,
           count(log_offset) FILTER (next_offset IS NULL OR log_offset >= next_offset)
               AS pending_records,
           CASE WHEN end_offset IS NULL THEN 'no_records'
                WHEN next_offset IS NULL THEN 'no_commit'
                WHEN next_offset < min(log_offset) THEN 'expired'
                WHEN next_offset > end_offset THEN 'past_end'
                WHEN next_offset = end_offset THEN 'caught_up' ELSE 'behind' END AS state
    FROM wanted LEFT JOIN latest USING (group_id, topic, log_partition)
                LEFT JOIN log_records USING (topic, log_partition)
    GROUP BY group_id, topic, log_partition, next_offset"""


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag at each commit and detect offset rewinds.

    A rewind means that the consumer reprocessed records.
    """
    return consumers.compute_lag_history(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "log_records"),
    )


CONSUMER_LAG_HISTORY_SQL = f"""
    WITH ends AS (
        SELECT *, (SELECT max(log_offset) + 1 FROM log_records AS r
                   WHERE r.topic = c.topic AND r.log_partition = c.log_partition
                     AND r.log_time <= c.committed_at) AS end_offset_then
        FROM offset_commits AS c)
    SELECT commit_id, group_id, topic, log_partition,
           {sql.to_utc_timestamp("committed_at")} AS committed_at, end_offset_then,
           if(end_offset_then < next_offset, 0, end_offset_then - next_offset) AS offset_lag,
           greatest(lag(next_offset) OVER w - next_offset, 0) AS rewound_by
    FROM ends
    WINDOW w AS (PARTITION BY group_id, topic, log_partition ORDER BY committed_at, commit_id)"""


def consumer_lag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's daily lag trend and estimated time to catch up.

    Steadily growing lag means more consumers are needed before retention deletes unread records.
    """
    return consumers.compute_lag_trends(consumer_lag_history(spark, data_dir))


CONSUMER_LAG_TRENDS_SQL = f"""
    SELECT group_id, topic, log_partition, CAST(committed_at AS DATE) AS day,
           count(*) AS commit_count, max(offset_lag) AS peak_lag,
           last(offset_lag ORDER BY committed_at, commit_id) AS closing_lag,
           if(min(hours) < max(hours), regr_slope(offset_lag, hours), NULL) AS lag_per_hour,
           CASE WHEN closing_lag = 0 THEN 0
                WHEN lag_per_hour < -0.001 THEN closing_lag / -lag_per_hour END AS hours_to_catch_up
    FROM (SELECT *, floor(epoch(CAST(committed_at AS TIME))) / 3600 AS hours
          FROM ({CONSUMER_LAG_HISTORY_SQL}))
    WHERE offset_lag IS NOT NULL GROUP BY group_id, topic, log_partition, day"""


def audit_silent_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per hour that are dropped from the metrics or included with zero-filled values.

    The processor never fails on bad records, so this audit surfaces them.
    """
    return audits.audit_data_loss(read_topic_records(spark, data_dir))


_NO_FIELDS = " AND ".join(f"{name} IS NULL" for name in READING_FIELDS)
AUDIT_SILENT_LOSS_SQL = f"""
    WITH classed AS (
        SELECT *, temperature + vibration + power_consumption_kw + defect_count IS NULL AS has_gap,
               CASE WHEN log_value IS NULL THEN 'no_value'
                    WHEN {_NO_FIELDS.replace("gps_coordinates", "gps_lat")} THEN 'no_fields'
                    WHEN timestamp IS NULL OR timestamp < 0 THEN 'no_time'
                    ELSE 'usable' END AS class
        FROM {sql.decoded()})
    SELECT date_trunc('hour', {sql.to_utc_timestamp("log_time")}) AS hour_start, count(*) AS record_count,
           count(*) FILTER (class = 'no_value') AS no_value,
           count(*) FILTER (class = 'no_fields') AS no_fields,
           count(*) FILTER (class = 'no_time') AS no_time,
           count(*) FILTER (class = 'usable') AS usable,
           count(*) FILTER (class = 'usable' AND has_gap) AS defaulted,
           count(*) FILTER (class = 'usable' AND machine_id || location IS NULL) AS unkeyed
    FROM classed GROUP BY ALL"""


def size_watermark_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate late-data loss for eight candidate watermark delays.

    Replays the log in one-minute batches to show the trade-off between data loss and latency.
    """
    return audits.estimate_late_data_loss(read_topic_records(spark, data_dir))


SIZE_WATERMARK_DELAY_SQL = f"""
    WITH kept AS (
        SELECT machine_id, location, {sql.floor_epoch("timestamp", 300)} + 300 AS window_end,
               max(timestamp) OVER (ORDER BY floor(epoch(log_time) / 60)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
        FROM {sql.decoded()} WHERE timestamp >= 0)
    SELECT delay_seconds, count(window_end) AS record_count,
           count(*) FILTER (window_end <= frontier - delay_seconds) AS lost_records,
           lost_records / nullif(record_count, 0) AS lost_share,
           count(DISTINCT (window_end, machine_id, location))
               FILTER (window_end <= frontier - delay_seconds) AS affected_windows
    FROM (SELECT unnest([0, 60, 300, 600, 1800, 3600, 21600, 86400]) AS delay_seconds)
         LEFT JOIN kept ON true
    GROUP BY delay_seconds"""
