"""Skew-resistant window operations that never sort a key's whole history in one task.

A window partitioned only by machine sends all rows of a hot key to a single task. These operators
split each sequence into blocks by position, process the blocks in parallel, and exchange only one
or two rows per block across boundaries. At one row per second, a daily block holds at most
86,400 rows, and 32-bit epochs span fewer than 50,000 days.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    ifnull,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from floorpulse.functions.epochs import DAY, slot
from floorpulse.functions.readings import present
from floorpulse.operators.skew import Aggregate

# After 64 half-lives a weight is far below double precision. A block plus that lookback spans
# 576 half-lives, so the scale factors used within a block stay well below 2**1023.
DECAY_HORIZON_HALF_LIVES = 64
_DECAY_BLOCK_SIZE = 512


def to_machine_time_series(
    readings: DataFrame, usable: Column, **values: Column | str
) -> DataFrame:
    """Aggregate to one row per ``machine_id`` and ``second``, taking the maximum of each value.

    This deduplicates before the shuffle and gives each machine's rows a strict order.
    """
    return (
        readings.filter(present("machine_id", "timestamp") & usable)
        .groupBy("machine_id", col("timestamp").cast("long").alias("second"))
        .agg(*[F.max(value).alias(name) for name, value in values.items()])
    )


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
    width: int = DAY,
) -> DataFrame:
    """Add window columns that look at most ``before`` positions back and ``after`` ahead.

    Rows near a block boundary are replicated to the adjacent block. ``columns`` receives the
    ordered window, which contains every row within those bounds and possibly rows outside them.
    """
    position_col = col(position)
    blocks = sequence(
        slot(position_col - after, width), slot(position_col + before, width)
    )
    window = Window.partitionBy(*keys, "_block").orderBy(position)
    return (
        df.withColumn("_block", explode(blocks))
        .withColumns(columns(window))
        .filter(col("_block") == slot(position_col, width))
        .drop("_block")
    )


def with_decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    half_life: int,
    build_terms: Callable[[WindowSpec], dict[str, Column]],
    include_own: bool = True,
) -> DataFrame:
    """Add exponentially decayed running sums, where each term's weight halves every ``half_life``.

    Scaling terms up by their time, and the sum down by the current time, turns the recurrence
    into a plain running sum. The result is accurate to double precision.
    """
    width = _DECAY_BLOCK_SIZE * half_life

    def build_sums(order: WindowSpec) -> dict[str, Column]:
        scale = F.pow(2.0, (col(position) - col("_block") * width) / half_life)
        frame = order.rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
        return {
            name: F.sum(term * scale).over(frame) / scale
            for name, term in build_terms(order).items()
        }

    return with_bounded_window_columns(
        df,
        keys,
        position,
        build_sums,
        before=DECAY_HORIZON_HALF_LIVES * half_life,
        width=width,
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    span: int,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``trailing_<column>`` aggregates over the range ``[position - span, position - 1]``.

    An empty sum is 0 and an empty maximum is null. Spark re-aggregates a sliding frame for every
    row. Here blocks are one span wide, so each frame is a suffix of the previous block plus a
    prefix of the current one. That takes two running aggregates, regardless of row density.
    """
    is_replica = col("_lent")
    replicated_df = df.withColumn("_lent", explode(lit([False, True]))).withColumns(
        {
            "_block": slot(position, span) + is_replica.cast("int"),
            "_phase": pmod(position, lit(span)),
        }
    )
    window = Window.partitionBy(*keys, "_block")
    prefix_frame = window.orderBy("_phase").rangeBetween(Window.unboundedPreceding, -1)
    suffix_frame = window.orderBy(desc("_phase")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def build_partials(agg_func: Aggregate, name: str) -> list[Column]:
        return [
            agg_func(when(~is_replica, col(name))).over(prefix_frame),
            agg_func(when(is_replica, col(name))).over(suffix_frame),
        ]

    aggregates = {
        name: sum(ifnull(partial, lit(0)) for partial in build_partials(F.sum, name))
        for name in sums
    }
    aggregates |= {name: greatest(*build_partials(F.max, name)) for name in maxima}
    return (
        replicated_df.withColumns(
            {f"trailing_{name}": value for name, value in aggregates.items()}
        )
        .filter(~is_replica)
        .drop("_lent", "_block", "_phase")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    blocks: Sequence[Column],
    keep: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``, with unbounded lookback.

    ``blocks`` partition the ordered rows into progressively coarser intervals. Only the first and
    last row of each interval are compared again at the next level. ``keep`` filters the result and
    may reference ``previous``; rows that fail it are dropped as soon as no later level needs them.
    """
    keep = lit(True) if keep is None else keep
    is_boundary = col("_edge")
    df = df.withColumns({"previous": lit(None), "_edge": lit(True)})
    for block in (*blocks, lit(0)):
        partition_key = when(is_boundary, block).otherwise(blocks[0])
        window = Window.partitionBy(*keys, is_boundary, partition_key).orderBy(*order)
        previous_row = lag(struct(*columns)).over(window)
        is_first_or_last = previous_row.isNull() | lead(order[0]).over(window).isNull()
        df = df.withColumns(
            {
                "previous": coalesce("previous", previous_row),
                "_edge": is_boundary & is_first_or_last,
            }
        ).filter(is_boundary | keep)
    return df.filter(keep).drop("_edge")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    widths: Sequence[float],
    **measures: Aggregate,
) -> DataFrame:
    """Add ``<measure>_before`` over all lower positions and ``<measure>_total`` over the key.

    Positions must be non-null and unique within a key. Each measure maps a column to an aggregate
    that can merge its own partial results: sum, product, minimum or maximum. Blocks are
    ``widths[0]`` positions wide; each further width groups that many blocks of the previous level.
    ``_before`` is null on a key's first row.
    """
    if not widths:
        key_window = Window.partitionBy(*(keys or [lit(0)]))
        preceding_frame = key_window.orderBy(position).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return df.withColumns(
            {
                f"{name}_before": agg_func(name).over(preceding_frame)
                for name, agg_func in measures.items()
            }
            | {
                f"{name}_total": agg_func(name).over(key_window)
                for name, agg_func in measures.items()
            }
        )

    block_col = f"_block{len(widths)}"
    blocked_df = df.withColumn(block_col, slot(position, widths[0]))
    block_totals_df = blocked_df.groupBy(*keys, block_col).agg(
        *[agg_func(name).alias(name) for name, agg_func in measures.items()]
    )
    # One seed row per block aggregates all earlier blocks. Its position is null, so it sorts first.
    seeds_df = with_running_aggregates(
        block_totals_df, keys, block_col, widths[1:], **measures
    ).select(
        *keys,
        block_col,
        *[col(f"{name}_before").alias(name) for name in measures],
        *[f"{name}_total" for name in measures],
    )
    block_window = Window.partitionBy(*keys, block_col).orderBy(position)
    preceding_frame = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns(
            {
                f"{name}_before": agg_func(name).over(preceding_frame)
                for name, agg_func in measures.items()
            }
            | {
                f"{name}_total": first(f"{name}_total").over(preceding_frame)
                for name in measures
            }
        )
        .filter(present(position))
        .drop(block_col)
    )


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    widths: Sequence[float],
    percents: dict[str, int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles per key: rank ``ceil(n * percent / 100)``, sorted ascending.

    ``histogram_df`` has one row per key and distinct value, with its ``count``; ``n`` is the key's
    total count. ``widths`` are as in :func:`with_running_aggregates`, and ``extra_aggs`` are
    additional aggregates over the histogram.
    """
    cumulative_count = zeroifnull("count_before") + col("count")

    def percentile(percent: int) -> Column:
        return F.min(
            when(cumulative_count * 100 >= col("count_total") * percent, col(value_col))
        )

    return (
        with_running_aggregates(histogram_df, keys, value_col, widths, count=F.sum)
        .groupBy(*keys)
        .agg(
            *[percentile(percent).alias(name) for name, percent in percents.items()],
            *extra_aggs,
        )
    )


def find_runs(
    points_df: DataFrame,
    value_col: str,
    max_gap: int | None = None,
    min_points: int = 1,
) -> DataFrame:
    """Find each machine's maximal runs of consecutive points with the same non-null ``value_col``.

    ``points_df`` has one row per ``machine_id`` and ``second``. A gap of more than ``max_gap``
    seconds also ends a run. Each run has ``first_second``, ``last_second``, ``point_count`` and
    ``following``: the ``second`` and ``value`` of the next point, or null if there is none.
    """
    partial_runs_df = points_df.select(
        "machine_id",
        col(value_col).alias("value"),
        col("second").alias("first_second"),
        col("second").alias("last_second"),
        lit(1).alias("point_count"),
        lit(None).alias("following"),
        slot("second", DAY).alias("_lane"),
    )
    has_min_points = col("point_count") >= min_points
    # Only a day's first and last run can span days; these share the null `_lane` partition.
    is_boundary = col("_leading") | col("following").isNull()
    daily_runs_df = (
        _merge_partial_runs(partial_runs_df, max_gap)
        .filter(is_boundary | has_min_points)
        .withColumn("_lane", when(~is_boundary, col("_lane")))
    )
    return (
        _merge_partial_runs(daily_runs_df, max_gap)
        .filter(has_min_points)
        .drop("_lane", "_leading")
        .withColumnRenamed("value", value_col)
    )


def _merge_partial_runs(partial_runs_df: DataFrame, max_gap: int | None) -> DataFrame:
    """Merge adjacent partial runs with the same value within each machine's ``_lane`` partition.

    A run is only extended if its ``following`` is still null and the gap is within ``max_gap``.
    """
    window = Window.partitionBy("machine_id", "_lane").orderBy("first_second")
    running_frame = window.rowsBetween(Window.unboundedPreceding, 0)
    next_point = col("_next")
    run_continues = col("following").isNull() & next_point["value"].eqNullSafe(
        col("value")
    )
    if max_gap is not None:
        run_continues &= next_point["second"] - col("last_second") <= max_gap
    is_run_start = ~lag(run_continues, 1, False).over(window)
    points_before_run = F.max(
        when(is_run_start, col("_counted") - col("point_count"))
    ).over(running_frame)
    first_point = struct(col("first_second").alias("second"), "value")
    return (
        partial_runs_df.withColumns(
            {
                "_next": lead(first_point).over(window),
                "_counted": F.sum("point_count").over(running_frame),
            }
        )
        .withColumns(
            {
                "_skipped": points_before_run,
                "_opened": F.max(when(is_run_start, col("first_second"))).over(
                    running_frame
                ),
            }
        )
        .filter(~run_continues)
        .select(
            "machine_id",
            "value",
            col("_opened").alias("first_second"),
            "last_second",
            (col("_counted") - col("_skipped")).alias("point_count"),
            coalesce("following", next_point).alias("following"),
            "_lane",
            (col("_skipped") == 0).alias("_leading"),
        )
    )
