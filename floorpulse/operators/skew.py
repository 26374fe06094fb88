"""Skew-resistant joins and group aggregations that distribute hot keys across tasks.

Salts are deterministic hashes of the row's content, so a retried task sends each row to the same
partition as before.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BinaryType, MapType

from floorpulse.sources.storage import checkpointed

Aggregate = Callable[[Column | str], Column]

BROADCAST_BYTES = 32 * 1024 * 1024
_LOOKUP_REPLICATION_FACTOR = 32
_GROUP_SALT_BUCKETS = 256


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join a batch or streaming DataFrame to a much smaller static lookup table.

    The lookup is materialized once, measured, and broadcast if it fits in ``broadcast_bytes``.
    Otherwise the join is salted: ``df`` gets a salt and the lookup is replicated for each value.
    """
    lookup_df = checkpointed(lookup_df)
    if _size_in_bytes(lookup_df) <= broadcast_bytes:
        return df.join(broadcast(lookup_df), list(keys), how)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(_LOOKUP_REPLICATION_FACTOR - 1)))
    )
    return (
        _with_salt(df, _LOOKUP_REPLICATION_FACTOR)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in ``broadcast_bytes``; for joins without hot keys.

    Measuring the size takes an extra scan, so ``df`` should be stored or checkpointed.
    """
    return broadcast(df) if _size_in_bytes(df) <= broadcast_bytes else df


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: tuple[Aggregate, str]
) -> DataFrame:
    """Add sums, minima or maxima of each row's group, specified as ``name=(function, column)``.

    Equivalent to a window over ``keys``, including null keys, but no task processes a whole group:
    rows are pre-aggregated per salt, and only the partial aggregates are merged.
    """
    salted_df = _with_salt(df, _GROUP_SALT_BUCKETS)
    partials_df = salted_df.groupBy(*keys, "_salt").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ]
    )
    window = Window.partitionBy(*keys)
    totals_df = partials_df.select(
        *[col(key).alias(f"_of_{key}") for key in (*keys, "_salt")],
        *[
            agg_func(name).over(window).alias(name)
            for name, (agg_func, _) in aggregates.items()
        ],
    )
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(f"_of_{key}")) for key in (*keys, "_salt"))
    )
    return salted_df.join(totals_df, join_condition).select(*df.columns, *aggregates)


def semi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    key_bytes: int | None = None,
) -> DataFrame:
    """Return the rows of ``left_df`` whose ``key`` occurs in ``right_df``.

    ``left_df`` must be unique by ``key``. If the right-side keys fit in ``broadcast_bytes``, it is
    filtered without a shuffle. Unless ``key_bytes`` gives their size as JSON, ``right_df`` is
    scanned twice, so it should be stored or checkpointed.
    """
    keys_df = right_df.select(key)
    can_broadcast = (
        _size_in_bytes(keys_df) if key_bytes is None else key_bytes
    ) <= broadcast_bytes
    return left_df.join(
        broadcast(keys_df) if can_broadcast else keys_df.distinct(), key, "left_semi"
    )


def anti_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of ``left_df`` whose ``key`` is null or does not occur in ``right_df``.

    Both sides may be large. Distinct salted keys are matched first, so a hot key on either side is
    never concentrated in one task. If the left-side keys fit in ``broadcast_bytes``, they are
    broadcast to pre-filter ``right_df``.
    """
    salted_df = checkpointed(_with_salt(left_df, _GROUP_SALT_BUCKETS))
    left_keys_df = salted_df.select(key, "_salt")
    if _size_in_bytes(left_keys_df) <= broadcast_bytes:
        right_df = right_df.join(broadcast(left_keys_df), key, "left_semi")
    matched_df = left_keys_df.distinct().join(
        right_df.select(key).distinct(), key, "left_semi"
    )
    return salted_df.join(matched_df, [key, "_salt"], "left_anti").select(
        left_df.columns
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a small rank limit in every task before the shuffle. When ``n`` exceeds the
    threshold for that optimization, the limit is applied per salt first.
    """

    def take_top_n(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(_with_salt(df, _GROUP_SALT_BUCKETS), [*keys, "_salt"]).drop(
            "_salt"
        )
    return take_top_n(df, keys)


def _size_in_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def _with_salt(df: DataFrame, num_buckets: int) -> DataFrame:
    hash_cols = [
        column.name
        for column in df.schema
        if not isinstance(column.dataType, (BinaryType, MapType))
    ]
    return df.withColumn(
        "_salt", pmod(xxhash64(*hash_cols), lit(num_buckets)).cast("int")
    )
