"""Bridge processing of broker deliveries: topic filtering, validation and metadata enrichment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat_ws,
    count,
    explode,
    from_json,
    inline,
    is_valid_utf8,
    length,
    lit,
    regexp_replace,
    rlike,
    sha2,
    substring,
    substring_index,
    translate,
    unix_micros,
    unix_seconds,
    uuid,
    when,
    zeroifnull,
)

from floorpulse.functions import json_text
from floorpulse.functions.evaluation import with_pushdown_barrier
from floorpulse.functions.topic_filters import (
    validate_filter,
    filter_to_regex,
    is_valid_filter,
)
from floorpulse.operators.decode import decode_utf8_strict
from floorpulse.operators.skew import join_lookup
from floorpulse.schema import DEVICE_TOPIC_FILTER, READINGS_TOPIC

PREVIEW_CHARACTERS = 100

_BRIDGE_METADATA_SCHEMA = (
    "record_id string, source_topic string, processing_timestamp bigint"
)


def filter_subscribed(
    deliveries: DataFrame, topic_filter: str = DEVICE_TOPIC_FILTER
) -> DataFrame:
    """Return the deliveries whose topic matches an MQTT topic filter."""
    return deliveries.filter(
        rlike("topic", filter_to_regex(validate_filter(topic_filter)))
    )


def validate_payloads(deliveries: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid payloads.

    A payload must be valid UTF-8 (else ``bad_utf8``), exactly one JSON value (``bad_json``) and
    an object (``not_object``). Its fields and their types are not checked here.
    """
    text = col("payload").cast("string")
    reason = (
        when(~is_valid_utf8(text), "bad_utf8")
        .when(json_text.is_object(text), None)
        .when(json_text.is_json(text), "not_object")
        .otherwise("bad_json")
    )
    return deliveries.withColumn("reason", with_pushdown_barrier(reason))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation and can be forwarded."""
    return validated.filter(col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return rejected deliveries with their raw payload, rejection reason and a text preview."""
    return validated.filter(col("reason").isNotNull()).withColumns(
        {
            "payload_bytes": length("payload").cast("long"),
            "preview": substring(decode_utf8_strict("payload"), 1, PREVIEW_CHARACTERS),
        }
    )


def to_log_messages(
    deliveries: DataFrame, target_topic: str = READINGS_TOPIC, random_ids: bool = False
) -> DataFrame:
    """Convert accepted deliveries to log messages with a record ID, source topic and arrival time.

    These three keys overwrite any that the device sent; the rest of the payload is unchanged.
    The ID is derived from the delivery, so it is stable across retries and replays. ``random_ids``
    generates a random UUID instead, which differs each time the delivery is processed.
    """
    metadata = {
        "record_id": uuid() if random_ids else _delivery_uuid(),
        "source_topic": col("topic"),
        "processing_timestamp": unix_seconds("received_at"),
    }
    text, keys = col("_text"), col("_keys")
    enriched_payload = json_text.append_members(col("payload").cast("string"), metadata)
    return (
        deliveries.withColumn("_text", enriched_payload)
        .withColumn("_keys", json_text.object_keys(text))
        .select(
            lit(target_topic).alias("topic"),
            json_text.deduplicate_keys(text, keys).alias("message"),
            col("received_at").alias("sent_at"),
            col("delivery_id").alias("sequence"),
        )
    )


def parse_forwarded_messages(records: DataFrame) -> DataFrame:
    """Parse the messages that the bridge wrote to a file log, extracting their metadata fields."""
    message = col("log_value").cast("string")
    return records.select(
        col("log_offset").alias("delivery_id"),
        col("topic").alias("target_topic"),
        inline(array(from_json(message, _BRIDGE_METADATA_SCHEMA))),
        array_size(array_distinct(json_text.object_keys(message))).alias("key_count"),
        message.alias("message"),
    )


def subscription_traffic(deliveries: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count the messages, distinct topics and bytes matched by each subscription's filter.

    Deliveries are pre-aggregated by topic. Each topic is then joined only to filters that start
    with the same first level or with a wildcard.
    """
    topic_filter = col("topic_filter")
    topic_stats = deliveries.groupBy("topic").agg(
        count("*").alias("messages"), F.sum(length("payload")).alias("bytes")
    )
    root_levels = array_distinct(array(substring_index("topic", "/", 1), lit("+")))
    filters = subscriptions.filter(is_valid_filter(topic_filter)).select(
        "subscription_id",
        translate(substring_index(topic_filter, "/", 1), "#", "+").alias("root"),
        filter_to_regex(topic_filter).alias("pattern"),
    )
    totals = {
        "message_count": F.sum("messages"),
        "topic_count": count("*"),
        "payload_bytes": F.sum("bytes"),
    }
    matched = (
        join_lookup(
            topic_stats.withColumn("root", explode(root_levels)), filters, ["root"]
        )
        .filter(rlike("topic", "pattern"))
        .groupBy("subscription_id")
        .agg(*[total.alias(name) for name, total in totals.items()])
    )
    return subscriptions.join(matched, "subscription_id", "left").select(
        "subscription_id",
        topic_filter,
        is_valid_filter(topic_filter).alias("is_valid"),
        *[zeroifnull(name).alias(name) for name in totals],
    )


def _delivery_uuid() -> Column:
    """Build a name-based UUID (version 8) from ``delivery_id`` and ``received_at``."""
    digest = sha2(concat_ws(":", "delivery_id", unix_micros("received_at")), 256)
    return regexp_replace(
        digest, r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
