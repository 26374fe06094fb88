"""Start, await and stop the streaming queries that make up a job."""

import time
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from floorpulse.session import PARTITIONS_SETTING, get_fixed_partition_count, overridden

_POLL_SECONDS = 0.02


class StreamGroup(ExitStack):
    """A context manager for streaming queries that share a lifecycle.

    Exiting the ``with`` block stops them all, whether on failure, interrupt or completion; other
    queries in the session are unaffected. A ``continuous`` group runs until the block exits.
    Otherwise each query processes the available data and terminates, which suits scheduled jobs.
    """

    def __init__(self, spark: SparkSession, continuous: bool = False):
        super().__init__()
        self.spark = spark
        self.continuous = continuous
        self.queries: dict[str, StreamingQuery] = {}

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        checkpoint: str,
        interval: str = "1 minute",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that checkpoints to the ``name`` subdirectory of ``checkpoint``."""
        trigger = (
            {"processingTime": interval} if self.continuous else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(
            **trigger
        )
        num_partitions = str(get_fixed_partition_count(self.spark))
        with overridden(
            self.spark, {PARTITIONS_SETTING: num_partitions, **(settings or {})}
        ):
            query = writer.start()
            self.callback(query.stop)
        self.queries[name] = query
        return query

    def wait(self, on_poll: Callable[[], None] = lambda: None) -> None:
        """Await all queries, calling ``on_poll`` on each poll; raise as soon as one fails."""
        running = list(self.queries.values())
        while running:
            # An interrupt during a blocking call to Spark would surface as a connection error.
            time.sleep(_POLL_SECONDS)
            on_poll()
            for terminated in [query for query in running if not query.isActive]:
                terminated.awaitTermination()
                running.remove(terminated)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    continuous: bool = False,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a job that consists of a single streaming query."""
    with StreamGroup(spark, continuous) as group:
        group.start("stream", writer, checkpoint, settings=settings)
        group.wait()
