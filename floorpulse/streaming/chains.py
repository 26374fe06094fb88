"""Entry points that run several pipeline stages as one job."""

from pyspark.sql import SparkSession

from floorpulse.jobs.monitor import LogReport, monitor_log
from floorpulse.operators.decode import decode
from floorpulse.schema import READINGS_TOPIC
from floorpulse.sources.logs import MessageLog
from floorpulse.sources.versioned import VersionedTable
from floorpulse.streaming.bridge import Bridge
from floorpulse.streaming.lifecycle import StreamGroup, run_stream
from floorpulse.streaming.processor import Processor, RunSummary
from floorpulse.streaming.table_writers import appending_writer


def run_scheduled_job(
    spark: SparkSession, processor: Processor
) -> tuple[LogReport, RunSummary]:
    """Run the log monitor, then process new records, as a single entry point for schedulers.

    Nothing is processed if the monitor fails. A retry resumes from the processor's checkpoint.
    """
    report = monitor_log(spark, processor.log, processor.topic)
    return report, processor.run(spark)


def bridge_and_process(
    spark: SparkSession, bridge: Bridge, processor: Processor, continuous: bool = False
) -> None:
    """Run the bridge and the processor end to end, each with its own checkpoint.

    If ``continuous``, the stages run concurrently, and both are stopped if either fails.
    """
    if not continuous:
        bridge.run()
        processor.run(spark)
        return
    with StreamGroup(spark, continuous=True) as group:
        bridge.start_in(group)
        processor.start_in(group)
        group.wait()


def archive_log(
    spark: SparkSession,
    log: MessageLog,
    archive: VersionedTable,
    checkpoint: str,
    topic: str = READINGS_TOPIC,
    continuous: bool = False,
) -> None:
    """Decode and archive every record in a topic before log retention deletes it."""
    readings = decode(log.stream(spark, topic, "earliest", checkpoint))
    run_stream(spark, appending_writer(readings, archive), checkpoint, continuous)
