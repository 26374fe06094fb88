"""Forward landed MQTT broker deliveries to the message log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from floorpulse.operators.deliveries import (
    filter_accepted,
    validate_payloads,
    filter_rejected,
    to_log_messages,
    filter_subscribed,
)
from floorpulse.schema import DEVICE_TOPIC_FILTER, READINGS_TOPIC
from floorpulse.sources.logs import MessageLog
from floorpulse.sources.sinks import Sink
from floorpulse.streaming.lifecycle import StreamGroup


@dataclass(frozen=True)
class Bridge:
    """Routes subscribed deliveries to the log if valid, or to a dead-letter sink otherwise.

    Attributes:
        deliveries: Streaming DataFrame conforming to ``DELIVERY_SCHEMA``.
        log: Destination for the enriched messages, written as UTF-8 bytes without a key.
        rejects_sink: Sink for rejected deliveries and their rejection reasons.
        checkpoint: Durable checkpoint directory. Reuse it to resume from a previous run.
        topic_filter: MQTT topic filter that selects the deliveries to process.
        target_topic: Log topic to write to.
        replay_window: Deduplication window for replayed deliveries, such as "1 day".
            Deduplication requires a shuffle; without it the bridge is stateless.
        random_ids: Assign random UUIDs instead of deterministic IDs that are stable across replays.
        write_every: Trigger interval for continuous runs.
    """

    deliveries: DataFrame
    log: MessageLog
    rejects_sink: Sink
    checkpoint: str
    topic_filter: str = DEVICE_TOPIC_FILTER
    target_topic: str = READINGS_TOPIC
    replay_window: str | None = None
    random_ids: bool = False
    write_every: str = "1 second"

    def run(self, continuous: bool = False) -> None:
        """Forward available deliveries and return, or run until interrupted if ``continuous``."""
        with StreamGroup(self.deliveries.sparkSession, continuous) as group:
            self.start_in(group)
            group.wait()

    def start_in(self, group: StreamGroup) -> None:
        """Start both output queries in ``group``; the caller awaits termination."""
        validated = validate_payloads(
            filter_subscribed(self.deliveries, self.topic_filter)
        )
        messages = to_log_messages(
            self._first_time(filter_accepted(validated)),
            self.target_topic,
            self.random_ids,
        )
        rejects = self._first_time(filter_rejected(validated))
        group.start(
            "forward", self.log.writer(messages), self.checkpoint, self.write_every
        )
        group.start(
            "rejects",
            self.rejects_sink.writer(rejects),
            self.checkpoint,
            self.write_every,
        )

    def _first_time(self, deliveries: DataFrame) -> DataFrame:
        if self.replay_window is None:
            return deliveries
        # Expire deduplication state by processing time, so no delivery is ever dropped as late.
        return (
            deliveries.withColumn("_seen_at", current_timestamp())
            .withWatermark("_seen_at", self.replay_window)
            .dropDuplicatesWithinWatermark(["delivery_id"])
            .drop("_seen_at")
        )
