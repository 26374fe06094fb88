"""Current and historical consumer group offsets and lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    max_by,
    pmod,
    regr_slope,
    shiftright,
    struct,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from floorpulse.functions.epochs import DAY, HOUR, slot, utc_day
from floorpulse.functions.readings import present
from floorpulse.operators.sequences import with_previous_row, with_running_aggregates
from floorpulse.operators.skew import join_lookup
from floorpulse.schema import LOG_PARTITION
from floorpulse.sources.storage import checkpointed

CONSUMER_KEY_COLUMNS = ("group_id", *LOG_PARTITION)

_OFFSET_RANGE_BITS = 12
_OFFSET_BLOCK_SIZE = 2**28
_MICROS_PER_MINUTE = 60_000_000
_FLAT_LAG_PER_HOUR = 1e-3


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even after a rewind."""
    latest_offset = max_by("next_offset", struct("committed_at", "commit_id"))
    return commits.groupBy(*CONSUMER_KEY_COLUMNS).agg(
        latest_offset.alias("next_offset")
    )


def compute_group_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer group's lag on every partition of the topics it reads.

    ``offset_lag`` is a difference of offsets, while ``pending_records`` is exact despite gaps.
    ``state`` also flags partitions with no commit and committed offsets that are out of range.
    """
    latest_commits = checkpointed(get_latest_commits(commits))
    offset_ranges = checkpointed(_count_by_offset_range(records, latest_commits))
    partition_bounds = offset_ranges.groupBy(*LOG_PARTITION).agg(
        F.min("first_offset").alias("first_offset"),
        (F.max("last_offset") + 1).alias("end_offset"),
        F.sum("records").alias("retained"),
    )
    offset_counts = (
        offset_ranges.select(
            *LOG_PARTITION, col("first_offset").alias("next_offset"), "records"
        )
        .unionByName(latest_commits.drop("group_id"), allowMissingColumns=True)
        .groupBy(*LOG_PARTITION, "next_offset")
        .agg(F.sum("records").alias("records"))
    )
    consumed_counts = with_running_aggregates(
        offset_counts, LOG_PARTITION, "next_offset", [_OFFSET_BLOCK_SIZE], records=F.sum
    )
    subscribed_partitions = (
        latest_commits.select("group_id", "topic")
        .distinct()
        .join(partition_bounds, "topic")
    )

    committed_offset = col("next_offset")
    end_offset = col("end_offset")
    state = (
        when(end_offset.isNull(), "no_records")
        .when(committed_offset.isNull(), "no_commit")
        .when(committed_offset < col("first_offset"), "expired")
        .when(committed_offset > end_offset, "past_end")
        .when(committed_offset == end_offset, "caught_up")
        .otherwise("behind")
    )
    return (
        latest_commits.join(
            subscribed_partitions.select(*CONSUMER_KEY_COLUMNS),
            list(CONSUMER_KEY_COLUMNS),
            "full",
        )
        .join(partition_bounds, list(LOG_PARTITION), "left")
        .join(consumed_counts, [*LOG_PARTITION, "next_offset"], "left")
        .select(
            *CONSUMER_KEY_COLUMNS,
            committed_offset,
            end_offset,
            _non_negative_offset_diff(end_offset, committed_offset).alias("offset_lag"),
            (zeroifnull("retained") - zeroifnull("records_before")).alias(
                "pending_records"
            ),
            state.alias("state"),
        )
    )


def compute_lag_history(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the lag behind the log end offset and the rewind distance at each commit.

    Commit times and log times are merged into one timeline per partition, where the log end
    offset is a running maximum. Each record's time is first rounded up to the next commit in its
    minute, or to the end of the minute, reducing the log to at most one row per commit and minute.
    """
    commits_with_micros = commits.withColumn("micros", unix_micros("committed_at"))
    micros = col("micros")
    minute = slot("micros", _MICROS_PER_MINUTE).alias("minute")
    commit_times = commits_with_micros.groupBy(*LOG_PARTITION, minute).agg(
        collect_set(micros).alias("asked_at")
    )
    log_offsets = records.select(
        *LOG_PARTITION, unix_micros("log_time").alias("micros"), "log_offset"
    )
    next_commit = array_min(
        F.filter("asked_at", lambda commit_micros: commit_micros >= micros)
    )
    rounded_micros = coalesce(next_commit, (col("minute") + 1) * _MICROS_PER_MINUTE - 1)
    timeline = checkpointed(
        join_lookup(
            log_offsets.select("*", minute),
            commit_times,
            [*LOG_PARTITION, "minute"],
            "left",
        )
        .select(*LOG_PARTITION, rounded_micros.alias("micros"), "log_offset")
        .unionByName(
            commits_with_micros.select(*LOG_PARTITION, "micros"),
            allowMissingColumns=True,
        )
        .groupBy(*LOG_PARTITION, "micros")
        .agg(
            F.max("log_offset").alias("offset"),
            bool_or(~present("log_offset")).alias("asked"),
        )
    )
    end_offsets = (
        with_running_aggregates(
            timeline, LOG_PARTITION, "micros", [_MICROS_PER_MINUTE], offset=F.max
        )
        .filter("asked")
        .select(
            *LOG_PARTITION,
            "micros",
            (greatest("offset", "offset_before") + 1).alias("end"),
        )
    )
    commits_with_previous = with_previous_row(
        commits_with_micros,
        CONSUMER_KEY_COLUMNS,
        order=["committed_at", "commit_id"],
        columns=["next_offset"],
        blocks=[slot(unix_seconds("committed_at"), HOUR)],
    )
    committed_offset = col("next_offset")
    return commits_with_previous.join(
        end_offsets, [*LOG_PARTITION, "micros"], "left"
    ).select(
        "commit_id",
        *CONSUMER_KEY_COLUMNS,
        "committed_at",
        col("end").alias("end_offset_then"),
        _non_negative_offset_diff(col("end"), committed_offset).alias("offset_lag"),
        zeroifnull(
            _non_negative_offset_diff(col("previous.next_offset"), committed_offset)
        ).alias("rewound_by"),
    )


def compute_lag_trends(history: DataFrame) -> DataFrame:
    """Compute each consumer's daily closing lag and lag slope from :func:`compute_lag_history`.

    ``hours_to_catch_up`` extrapolates the slope, and is null if a non-zero lag is not decreasing.
    """
    commit_epoch = unix_seconds("committed_at")
    lag = col("offset_lag")
    closing_lag = col("closing_lag")
    slope = col("lag_per_hour")
    hours_to_catch_up = when(closing_lag == 0, 0.0).when(
        slope < -_FLAT_LAG_PER_HOUR, closing_lag / -slope
    )
    return (
        history.filter(present("offset_lag"))
        .groupBy(*CONSUMER_KEY_COLUMNS, utc_day(commit_epoch).alias("day"))
        .agg(
            count("*").alias("commit_count"),
            F.max(lag).alias("peak_lag"),
            max_by(lag, struct("committed_at", "commit_id")).alias("closing_lag"),
            regr_slope(lag, pmod(commit_epoch, lit(DAY)) / HOUR).alias("lag_per_hour"),
        )
        .withColumn("hours_to_catch_up", hours_to_catch_up)
    )


def _count_by_offset_range(records: DataFrame, latest_commits: DataFrame) -> DataFrame:
    """Count log records in offset ranges that never straddle a committed offset.

    One scan serves all groups. Ranges span 4,096 offsets; those that contain a committed offset
    are split into single offsets.
    """
    range_keys = [*LOG_PARTITION, "stretch"]
    ranges_with_commits = (
        latest_commits.withColumn(
            "stretch", shiftright("next_offset", _OFFSET_RANGE_BITS)
        )
        .select(*range_keys, lit(True).alias("near"))
        .distinct()
    )
    offsets = records.select(
        *LOG_PARTITION,
        "log_offset",
        shiftright("log_offset", _OFFSET_RANGE_BITS).alias("stretch"),
    )
    return (
        join_lookup(offsets, ranges_with_commits, range_keys, "left")
        .groupBy(*range_keys, when(col("near"), col("log_offset")).alias("single"))
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            count("*").alias("records"),
        )
    )


def _non_negative_offset_diff(offset: Column, other: Column) -> Column:
    """Return ``offset - other`` clamped at 0, or null if either is null."""
    return when(offset < other, 0).otherwise(offset - other)
