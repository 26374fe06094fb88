"""Queries over broker deliveries: forwarding, quarantine, routing and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from floorpulse.operators import audits, deliveries, repairs
from floorpulse.plans import sql_parts as sql
from floorpulse.plans.inputs import read_device_deliveries
from floorpulse.schema import READING_FIELDS
from floorpulse.sources.logs import FileLog
from floorpulse.sources.sinks import parquet_sink
from floorpulse.sources.storage import new_run_folder, materialize_parquet
from floorpulse.sources.tables import read_table
from floorpulse.streaming.bridge import Bridge
from floorpulse.streaming.chains import bridge_and_process
from floorpulse.streaming.processor import Processor

_INSPECTED = f"""(
    SELECT *, CASE WHEN body IS NULL THEN 'bad_utf8'
                   WHEN NOT {sql.is_valid_json("body")} THEN 'bad_json'
                   WHEN json_type(body) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM (SELECT *, try(decode(payload)) AS body FROM device_messages
          WHERE topic = 'machine' OR starts_with(topic, 'machine/')))"""


def bridge_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries through the bridge and return the messages written to the log.

    Each valid delivery under ``machine/#`` produces one message with its id, topic and arrival
    time. Keys not declared in the schema are preserved.
    """
    bridge = _build_bridge(spark, data_dir, new_run_folder(spark, "bridge"))
    bridge.run()
    return deliveries.parse_forwarded_messages(bridge.log.read(spark))


def device_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bridge and processor end to end and return metrics for closed windows.

    Each stage has its own checkpoint, and rejected deliveries go to a dead-letter table.
    """
    folder = new_run_folder(spark, "device-to-warehouse")
    bridge = _build_bridge(spark, data_dir, folder)
    sink = parquet_sink(f"{folder}/metrics")
    processor = Processor(
        bridge.log, f"{folder}/processor-checkpoint", sink, start="earliest"
    )
    bridge_and_process(spark, bridge, processor)
    return spark.read.parquet(f"{folder}/metrics")


DEVICE_TO_WAREHOUSE_SQL = sql.closed_window_metrics_sql(
    sql.decoded(f"(SELECT payload AS log_value FROM {_INSPECTED} WHERE reason IS NULL)")
)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deliveries partitioned by validation outcome and return rejections with their reasons.

    Rejected deliveries are stored with their raw payloads so they can be repaired and replayed.
    """
    folder = new_run_folder(spark, "quarantine")
    validated_df = deliveries.validate_payloads(
        _read_subscribed_deliveries(spark, data_dir)
    )
    outcome = when(col("reason").isNull(), "accepted").otherwise("rejected")
    validated_df.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(
        folder
    )
    stored_df = spark.read.schema(
        f"{validated_df.schema.toDDL()}, outcome string"
    ).parquet(folder)
    return deliveries.filter_rejected(stored_df.filter("outcome = 'rejected'")).select(
        "delivery_id", "topic", "received_at", "reason", "payload_bytes", "preview"
    )


QUARANTINE_BAD_MESSAGES_SQL = f"""
    SELECT delivery_id, topic, {sql.to_utc_timestamp("received_at")} AS received_at, reason,
           octet_length(payload) AS payload_bytes, left(body, 100) AS preview
    FROM {_INSPECTED} WHERE reason IS NOT NULL"""


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected deliveries, append successful repairs to a log and return all attempts.

    ``repaired_text`` is null for deliveries that cannot be repaired.
    """
    folder = new_run_folder(spark, "repaired-messages")
    rejected_df = deliveries.filter_rejected(
        deliveries.validate_payloads(_read_subscribed_deliveries(spark, data_dir))
    )
    attempts_df = materialize_parquet(
        repairs.with_repairs(rejected_df), f"{folder}/attempts"
    )
    FileLog(f"{folder}/log").append(
        deliveries.to_log_messages(repairs.repaired_deliveries(attempts_df))
    )
    return attempts_df.select(
        "delivery_id", "topic", "reason", "repairs", "repaired_text"
    )


def match_topic_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the device traffic matching each subscription's topic filter.

    A message is counted once for every filter it matches. Invalid and unmatched filters are
    included with zero counts.
    """
    return deliveries.subscription_traffic(
        read_table(spark, data_dir, "device_messages"),
        read_table(spark, data_dir, "topic_subscriptions"),
    )


MATCH_TOPIC_SUBSCRIPTIONS_SQL = """
    WITH filters AS (
        SELECT *, string_split(topic_filter, '/') AS levels,
               levels[-1] = '#' AS is_open,
               CASE WHEN is_open THEN levels[:-2] ELSE levels END AS fixed,
               topic_filter <> '' AND 0 = len(list_filter(
                   fixed, lambda level: level <> '+' AND regexp_matches(level, '[+#]'))) AS is_valid
        FROM topic_subscriptions),
    messages AS (SELECT *, string_split(topic, '/') AS parts FROM device_messages)
    SELECT subscription_id, topic_filter, is_valid,
           count(topic) AS message_count, count(DISTINCT topic) AS topic_count,
           CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes
    FROM filters LEFT JOIN messages
      ON is_valid
     AND (len(parts) = len(fixed) OR is_open AND len(parts) > len(fixed))
     AND len(list_filter(fixed, lambda level, i: level NOT IN ('+', parts[i]))) = 0
     AND NOT (levels[1] IN ('+', '#') AND starts_with(topic, '$'))
    GROUP BY ALL"""


def audit_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile observed payload keys and value types, flagging the keys declared in the schema.

    Returns one row per key and type. Its first-seen timestamp helps date firmware changes.
    """
    return audits.profile_payload_schema(_read_subscribed_deliveries(spark, data_dir))


AUDIT_PAYLOAD_SCHEMA_SQL = f"""
    WITH used AS MATERIALIZED (SELECT * FROM {_INSPECTED} WHERE reason IS NULL),
    members AS (
        SELECT delivery_id, received_at, item.key AS key_name, max_by(item.type, item.id) AS kind
        FROM used, json_each(body) AS item GROUP BY ALL)
    SELECT key_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           key_name IN {tuple(READING_FIELDS)} AS is_declared,
           count(*) AS message_count, count(*) / (SELECT count(*) FROM used) AS share,
           {sql.to_utc_timestamp("min(received_at)")} AS first_seen, {sql.to_utc_timestamp("max(received_at)")} AS last_seen
    FROM members GROUP BY 1, 2"""


def audit_redeliveries(
    spark: SparkSession, data_dir: str, topic_filter: str | None = None
) -> DataFrame:
    """Count broker redeliveries by QoS level and DUP flag.

    Shows how much the metrics double-count and how reliable the senders' DUP flag is.
    Includes all deliveries unless an MQTT ``topic_filter`` is given.
    """
    deliveries_df = read_device_deliveries(spark, data_dir)
    if topic_filter is not None:
        deliveries_df = deliveries.filter_subscribed(deliveries_df, topic_filter)
    return audits.count_redeliveries(deliveries_df)


AUDIT_REDELIVERIES_SQL = """
    SELECT qos, dup_flag, count(*) AS delivery_count, count(*) FILTER (turn > 1) AS repeat_count,
           repeat_count / delivery_count AS repeat_share
    FROM (SELECT *, row_number() OVER w AS turn FROM device_messages
          WINDOW w AS (PARTITION BY topic, payload ORDER BY received_at, delivery_id))
    GROUP BY qos, dup_flag"""


def _read_subscribed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.filter_subscribed(read_device_deliveries(spark, data_dir))


def _build_bridge(spark: SparkSession, data_dir: str, folder: str) -> Bridge:
    return Bridge(
        read_device_deliveries(spark, data_dir, streaming=True),
        FileLog(f"{folder}/log"),
        parquet_sink(f"{folder}/rejected"),
        f"{folder}/bridge-checkpoint",
    )
