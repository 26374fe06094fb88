"""Process the message log into cleaned readings and metrics for closed windows."""

import logging
import time
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from floorpulse.operators.clean import clean_readings, register_readings_view
from floorpulse.operators.decode import decode
from floorpulse.operators.metrics import METRIC_FIELDS
from floorpulse.schema import (
    LATENESS_SECONDS,
    LOG_POSITION,
    READINGS_TOPIC,
    WINDOW_SECONDS,
)
from floorpulse.sources.logs import MessageLog, StartingOffsets
from floorpulse.sources.sinks import Sink, preview_writer
from floorpulse.streaming.lifecycle import StreamGroup
from floorpulse.streaming.windows import closed_window_metrics

logger = logging.getLogger(__name__)

_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}
_PROGRESS_POLL_SECONDS = 2


@dataclass(frozen=True)
class RunSummary:
    """Record and window counts for one run of the metrics query."""

    records_read: int = 0
    windows_appended: int = 0
    records_appended: int = 0


@dataclass(frozen=True)
class Processor:
    """Streams one log topic to several sinks, each checkpointed independently.

    Attributes:
        log: Source message log.
        checkpoint: Durable checkpoint directory. Reuse it to resume from a previous run.
        metrics_sink: Sink that receives each closed window once.
        readings_sink: Sink that receives every record as a cleaned reading with its log position.
        preview: Whether to print three cleaned readings per batch.
        topic: Log topic to read from.
        start: "latest", "earliest" or per-partition offsets. Applies only to the first run.
        window_seconds: Window duration.
        lateness_seconds: Watermark delay for late readings, in event time.
        skip_missing: Exclude missing measures from the metrics instead of treating them as zero.
        deduplicate: Deduplicate redelivered readings before computing the metrics.
        strict_late: Also drop late readings in the batch that closes their window. By default
            that batch still counts them.
        max_lead_seconds: Exclude a reading from the metrics if its event time is more than this
            far ahead of its log time. Otherwise clock skew on one machine could advance the
            watermark and close every machine's windows early. These readings go to ``ahead_sink``.
        write_every: Trigger interval for the sinks in continuous runs.
        preview_every: Trigger interval for the preview in continuous runs.
    """

    log: MessageLog
    checkpoint: str
    metrics_sink: Sink | None = None
    readings_sink: Sink | None = None
    preview: bool = False
    topic: str = READINGS_TOPIC
    start: StartingOffsets = "latest"
    window_seconds: int = WINDOW_SECONDS
    lateness_seconds: int = LATENESS_SECONDS
    skip_missing: bool = False
    deduplicate: bool = False
    strict_late: bool = False
    max_lead_seconds: int | None = None
    ahead_sink: Sink | None = None
    write_every: str = "1 minute"
    preview_every: str = "10 seconds"

    def __post_init__(self) -> None:
        if not (self.metrics_sink or self.readings_sink or self.preview):
            raise ValueError(
                "the processor needs a metrics sink, a readings sink or the preview"
            )
        if self.strict_late and self.deduplicate:
            raise ValueError(
                "strict_late allows one stateful step, but deduplicate needs two"
            )
        if (self.max_lead_seconds is None) != (self.ahead_sink is None):
            raise ValueError("max_lead_seconds and ahead_sink go together")

    def run(self, spark: SparkSession, continuous: bool = False) -> RunSummary:
        """Process available records and return, or run until interrupted if ``continuous``.

        If a query fails, the others are stopped and its exception is raised.
        """
        with StreamGroup(spark, continuous) as group:
            self.start_in(group)
            tracker = _ProgressTracker(group.queries.get("metrics"))
            group.wait(tracker.update_if_due)
            return tracker.update()

    def start_in(self, group: StreamGroup) -> None:
        """Start the output queries in ``group``; the caller awaits termination."""
        records = self.log.stream(group.spark, self.topic, self.start, self.checkpoint)
        readings = decode(records, keep=LOG_POSITION)
        logger.info(
            "Decoding %s as\n%s",
            self.topic,
            register_readings_view(readings).schema.treeString(),
        )
        if self.metrics_sink:
            writer = self.metrics_sink.writer(self._metrics(records))
            settings = _SINGLE_WATERMARK_SETTINGS if self.strict_late else None
            group.start("metrics", writer, self.checkpoint, self.write_every, settings)
        if self.readings_sink:
            writer = self.readings_sink.writer(clean_readings(readings))
            group.start("readings", writer, self.checkpoint, self.write_every)
        if self.ahead_sink:
            future_dated = decode(records, keep=[*LOG_POSITION, "log_time"]).filter(
                self._is_ahead()
            )
            group.start(
                "ahead",
                self.ahead_sink.writer(future_dated),
                self.checkpoint,
                self.write_every,
            )
        if self.preview:
            writer = preview_writer(clean_readings(readings))
            group.start("preview", writer, self.checkpoint, self.preview_every)

    def _metrics(self, records: DataFrame) -> DataFrame:
        observed_records = records.observe("read", count("*").alias("records_read"))
        readings = decode(observed_records, METRIC_FIELDS, keep=["log_time"])
        if self.ahead_sink:
            readings = readings.filter(~self._is_ahead())
        metrics = closed_window_metrics(
            readings.drop("log_time"),
            self.window_seconds,
            self.lateness_seconds,
            self.skip_missing,
            self.deduplicate,
        )
        return metrics.observe(
            "appended",
            count("*").alias("windows_appended"),
            F.sum("record_count").alias("records_appended"),
        )

    def _is_ahead(self) -> Column:
        return col("timestamp") > unix_seconds("log_time") + self.max_lead_seconds


class _ProgressTracker:
    """Accumulates a running query's observed metrics, as Spark keeps only the last 100 updates."""

    def __init__(self, query: StreamingQuery | None):
        self._query = query
        self._totals = Counter()
        self._next_batch = 0
        self._updated_at = time.monotonic()

    def update_if_due(self) -> None:
        if time.monotonic() - self._updated_at > _PROGRESS_POLL_SECONDS:
            self.update()

    def update(self) -> RunSummary:
        self._updated_at = time.monotonic()
        for progress in self._query.recentProgress if self._query else ():
            if progress.observedMetrics and progress.batchId >= self._next_batch:
                self._next_batch = progress.batchId + 1
                for counts in progress.observedMetrics.values():
                    self._totals.update(
                        {name: n or 0 for name, n in counts.asDict().items()}
                    )
        return RunSummary(**self._totals)
