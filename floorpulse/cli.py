"""Run the telemetry jobs and the named queries from the command line."""

import json
import logging
import signal
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorpulse import schema
from floorpulse.jobs import archive
from floorpulse.jobs.metrics_table import MetricsTable
from floorpulse.jobs.monitor import monitor_log
from floorpulse.operators.decode import encode
from floorpulse.plans.catalog import named_queries
from floorpulse.session import build_session
from floorpulse.sources.logs import MessageLog, StartingOffsets, open_log
from floorpulse.sources.sinks import Sink, open_sink
from floorpulse.sources.tables import stream_parquet
from floorpulse.streaming.bridge import Bridge
from floorpulse.streaming.chains import archive_log
from floorpulse.streaming.processor import Processor

logger = logging.getLogger(__name__)

_TARGET_HELP = "a Parquet folder or bigquery://project.dataset.table"
_EXIT_INTERRUPTED = 130


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, stopping its streams gracefully on SIGINT or SIGTERM."""
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("floorpulse").setLevel(logging.INFO)
    with build_session(master=options.master, settings=dict(options.conf)) as spark:
        # PySpark's own handler cancels the running batch, which a stream reports as a failure.
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, signal.default_int_handler)
        try:
            options.run(spark, options)
        except KeyboardInterrupt:
            logger.info("Stopped on request")
            # Exit non-zero so schedulers do not treat an interrupted run as successful.
            if not getattr(options, "continuous", False):
                raise SystemExit(_EXIT_INTERRUPTED) from None


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments. Call ``options.run(spark, options)`` to execute the chosen command."""
    parser = ArgumentParser("floorpulse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *arg_builders: Callable) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_args in arg_builders:
            add_args(subparser)

    add_command(
        "bridge",
        _run_bridge,
        _add_log_args,
        _add_stream_args,
        _add_sink_args,
        _add_bridge_args,
    )
    add_command(
        "process",
        _run_processor,
        _add_log_args,
        _add_stream_args,
        _add_sink_args,
        _add_processor_args,
    )
    add_command("monitor", _run_monitor, _add_log_args)
    add_command(
        "archive", _run_archive, _add_log_args, _add_stream_args, _add_archive_args
    )
    add_command(
        "tidy-archive", _run_archive_maintenance, _add_archive_args, _add_retention_args
    )
    add_command("republish", _run_republish, _add_log_args, _add_readings_args)
    add_command("backfill", _run_backfill, _add_readings_args, _add_backfill_args)
    add_command("query", _query, _add_query_args)
    return parser.parse_args(argv)


def _run_bridge(spark: SparkSession, options: Namespace) -> None:
    """Validate and stamp landed device messages, and forward them to the log."""
    bridge = Bridge(
        stream_parquet(spark, options.deliveries, schema.DELIVERY_SCHEMA),
        _open_log_from_options(options),
        _open_sink_from_options(options, options.rejects),
        options.checkpoint,
        topic_filter=options.topic_filter,
        target_topic=options.topic,
        replay_window=options.replay_window,
        random_ids=options.random_ids,
    )
    bridge.run(options.continuous)


def _add_bridge_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--deliveries", required=True, help="the folder where deliveries land"
    )
    parser.add_argument("--rejects", required=True, help=_TARGET_HELP)
    parser.add_argument("--topic-filter", default=schema.DEVICE_TOPIC_FILTER)
    parser.add_argument(
        "--replay-window", help="skip replayed deliveries for so long: '1 day'"
    )
    parser.add_argument(
        "--random-ids", action="store_true", help="stamp random record ids"
    )


def _run_processor(spark: SparkSession, options: Namespace) -> None:
    """Stream the log into closed window metrics and cleaned readings."""
    processor = Processor(
        _open_log_from_options(options),
        options.checkpoint,
        metrics_sink=_open_sink_from_options(options, options.metrics),
        readings_sink=_open_sink_from_options(options, options.cleaned),
        preview=options.preview,
        topic=options.topic,
        start=options.start,
        window_seconds=options.window_seconds,
        lateness_seconds=options.lateness_seconds,
        skip_missing=options.skip_missing,
        deduplicate=options.deduplicate,
        strict_late=options.strict_late,
        max_lead_seconds=options.max_lead_seconds,
        ahead_sink=_open_sink_from_options(options, options.ahead),
    )
    if options.monitor_first:
        monitor_log(spark, processor.log, processor.topic)
    logger.info("Finished: %s", processor.run(spark, options.continuous))


def _add_processor_args(parser: ArgumentParser) -> None:
    parser.add_argument("--metrics", help=f"for window metrics: {_TARGET_HELP}")
    parser.add_argument("--cleaned", help="likewise, for cleaned readings")
    parser.add_argument(
        "--ahead", help="likewise, for readings beyond --max-lead-seconds"
    )
    parser.add_argument(
        "--start",
        type=_parse_starting_offsets,
        default="latest",
        help='latest, earliest or offsets: {"0": 17}. Kafka needs every partition named; '
        "a Parquet log reads the unnamed ones whole",
    )
    parser.add_argument("--window-seconds", type=int, default=schema.WINDOW_SECONDS)
    parser.add_argument("--lateness-seconds", type=int, default=schema.LATENESS_SECONDS)
    parser.add_argument(
        "--max-lead-seconds", type=int, help="how far a clock may run ahead"
    )
    flags = {
        "--preview": "print three cleaned readings per batch",
        "--monitor-first": "report on the log first, and process nothing if that fails",
        "--skip-missing": "leave missing measures out instead of counting them as zero",
        "--deduplicate": "count a redelivered reading once",
        "--strict-late": "drop a late reading already in the batch that closes its window",
    }
    for flag, help_text in flags.items():
        parser.add_argument(flag, action="store_true", help=help_text)


def _run_monitor(spark: SparkSession, options: Namespace) -> None:
    """Report the log's topics, the target topic's end offsets and a sample of it."""
    monitor_log(spark, _open_log_from_options(options), options.topic)


def _run_republish(spark: SparkSession, options: Namespace) -> None:
    """Replay archived readings into the log as JSON messages."""
    _open_log_from_options(options).append(
        encode(_load_readings(spark, options), options.topic)
    )


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the days of a metrics table that the given readings cover."""
    MetricsTable(spark, options.table, options.window_seconds).backfill(
        _load_readings(spark, options)
    )


def _add_backfill_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="the folder of the metrics table"
    )
    parser.add_argument("--window-seconds", type=int, default=schema.WINDOW_SECONDS)


def _run_archive(spark: SparkSession, options: Namespace) -> None:
    """Stream the log into an archive table of decoded readings."""
    table = archive.open_archive_table(spark, options.table)
    archive_log(
        spark,
        _open_log_from_options(options),
        table,
        options.checkpoint,
        options.topic,
        options.continuous,
    )


def _run_archive_maintenance(spark: SparkSession, options: Namespace) -> None:
    """Take old days out of an archive table and merge the small files of the others."""
    table = archive.open_archive_table(spark, options.table)
    if not table.exists():
        raise FileNotFoundError(f"no table at {options.table}")
    day_count = len(table.days())
    archive.expire_and_compact(table, options.keep_from).orderBy("arrival_day").show(
        day_count
    )
    logger.info("Folders that the table no longer uses: %s", table.unused_folders())


def _add_archive_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="the folder of the archive table"
    )


def _add_retention_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keep-from", required=True, type=date.fromisoformat, metavar="DATE"
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a folder of tables."""
    result_df = named_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _add_query_args(parser: ArgumentParser) -> None:
    queries = named_queries()
    descriptions = (
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    parser.epilog = "\n".join(["queries:", *descriptions])
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", help="a new Parquet folder; without it, 20 rows are printed"
    )


def _add_log_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--log", required=True, help="a Parquet folder or kafka://host:port"
    )
    parser.add_argument(
        "--topic", default=schema.READINGS_TOPIC, help="the topic of the readings"
    )
    _add_key_value_arg(parser, "--log-option", "an option for the log's connector")


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="a durable folder for the progress"
    )
    parser.add_argument(
        "--continuous", action="store_true", help="run until interrupted"
    )


def _add_sink_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--staging-bucket", help="the bucket through which BigQuery is loaded"
    )
    _add_key_value_arg(
        parser, "--sink-option", "an option for the sinks, such as credentialsFile"
    )


def _add_readings_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--readings", required=True, help="an archive table or plain Parquet"
    )


def _add_key_value_arg(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _parse_starting_offsets(text: str) -> StartingOffsets:
    if text in ("earliest", "latest"):
        return text
    return {
        int(partition): int(offset)
        for partition, offset in dict(json.loads(text)).items()
    }


def _load_readings(spark: SparkSession, options: Namespace) -> DataFrame:
    table = archive.open_archive_table(spark, options.readings)
    if table.exists():
        return table.read()
    return spark.read.schema(schema.READING_SCHEMA).parquet(options.readings)


def _open_log_from_options(options: Namespace) -> MessageLog:
    return open_log(options.log, dict(options.log_option))


def _open_sink_from_options(options: Namespace, target: str | None) -> Sink | None:
    return (
        open_sink(target, options.staging_bucket, dict(options.sink_option))
        if target
        else None
    )
