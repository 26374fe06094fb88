"""Best-fit packing of token pieces into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from the length histogram, which
has at most ``capacity`` entries regardless of corpus size. Spark then ranks the pieces within each
length and joins them to the plan on length and rank.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)

from floorpulse.sources.storage import write_scratch_table

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_bin",
    "first_bin",
    "first_offset",
)


class BinPattern(NamedTuple):
    """A layout shared by ``n_bins`` bins. ``contents`` maps piece length to count per bin."""

    contents: Counter[int]
    n_bins: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces contiguously into sequences, adding ``sequence_id`` and ``offset`` columns.

    Requires a ``length`` column. Pieces whose length is null, below 1 or above ``capacity`` get
    nulls in both outputs. Duplicate rows are packed separately, and pieces of equal length are
    ordered by row hash, so the result does not depend on partitioning. Existing columns with the
    output names are replaced; other columns pass through.
    """
    length = col("length")
    rows = write_scratch_table(
        pieces.select(length.cast("long"), struct("*").alias("row")), "pieces"
    )
    histogram = dict(
        rows.filter(length.between(1, capacity)).groupBy(length).count().collect()
    )
    slots = list(_iter_slots(plan_bins(histogram, capacity)))
    columns = {
        name: [slot[index] for slot in slots]
        for index, name in enumerate(_SLOT_COLUMNS)
    }
    # Safe to broadcast: the capacity bounds the plan size (see ``plan_bins``).
    plan = broadcast(
        _create_int64_dataframe(rows, columns).withColumnRenamed(
            "length", "slot_length"
        )
    )

    rank = col("rank")
    rank_in_slot = col("rank") - col("first_rank")
    join_condition = (
        (length == col("slot_length")) & (rank_in_slot >= 0) & (rank < col("end_rank"))
    )
    sequence_id = col("first_bin") + call_function("div", rank_in_slot, col("per_bin"))
    offset = col("first_offset") + rank_in_slot % col("per_bin") * length
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        _rank_within_length(rows, histogram)
        .join(plan, join_condition, "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences with token ``ids`` and piece start ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Iterator[BinPattern]:
    """Yield bin patterns that pack ``histogram[length]`` pieces of each length.

    Each pattern takes the longest remaining piece plus the subset that minimizes slack (Fleszar
    and Hindi, "New heuristics for one-dimensional bin-packing", 2002). It repeats until some length
    has too few pieces for another bin, which at least halves that length's count. Each length
    therefore limits at most ``log2(capacity / length) + 2`` patterns, giving fewer than
    ``4 * capacity`` patterns in total.
    """
    remaining = +Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        contents = find_best_fit_subset(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        contents[longest] += 1
        n_bins = min(remaining[length] // count for length, count in contents.items())
        for length, count in contents.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                lengths.remove(length)
        yield BinPattern(contents, n_bins)


def find_best_fit_subset(
    lengths: list[int], remaining: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the piece counts per length that best fill ``capacity`` (bounded subset sum).

    ``lengths`` must be ascending, with ``remaining[length]`` pieces available for each. Bit ``s``
    of ``reachable_sums`` is set if some subset sums to ``s``. Long pieces are tried first and the
    search stops at an exact fit, which saves short pieces for later bins.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        n_usable = min(remaining[length], capacity // length)
        group_size = 1
        while n_usable:
            # Binary splitting: groups of 1, 2, 4, ... pieces can represent any count.
            steps.append((length, group_size, reachable_sums))
            reachable_sums |= (reachable_sums << length * group_size) & capacity_mask
            n_usable -= group_size
            group_size = min(2 * group_size, n_usable)
        if reachable_sums >> capacity:
            break
    selected = Counter()
    total = reachable_sums.bit_length() - 1
    for length, group_size, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _iter_slots(patterns: Iterator[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping a range of ranks to bins and offsets."""
    assigned_counts, first_bin = Counter(), 0
    for contents, n_bins in patterns:
        offset = 0
        for length, per_bin in sorted(contents.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_bin * n_bins
            yield length, first_rank, assigned_counts[
                length
            ], per_bin, first_bin, offset
            offset += per_bin * length
        first_bin += n_bins


def _rank_within_length(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``rank``, a zero-based row number within each length.

    Lengths are salted to handle skew. The number of salts and the rows per salt both grow with the
    square root of the length's row count, so a dominant length does not overload a single task.
    """
    n_salts = [isqrt(count) // 2 + 1 for count in histogram.values()]
    salt_counts = broadcast(
        _create_int64_dataframe(rows, {"length": list(histogram), "n_salts": n_salts})
    )
    row_schema = rows.schema["row"].dataType
    hashable_fields = [
        field.name
        for field in row_schema
        if "map<" not in field.dataType.simpleString()
    ]
    row_hash = xxhash64(*(col("row")[name] for name in hashable_fields))
    salted = rows.join(salt_counts, "length", "left").select(
        "length", "row", coalesce(pmod(row_hash, "n_salts"), row_hash).alias("salt")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_offsets = (
        salted.join(salt_counts, "length", "left_semi")
        .groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_count - col("count")).alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(row_hash)
    )
    return salted.join(salt_offsets, ["length", "salt"], "left").select(
        "length", "row", (col("before") + row_number - 1).alias("rank")
    )


def _create_int64_dataframe(
    reference_df: DataFrame, columns: Mapping[str, list[int]]
) -> DataFrame:
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    return reference_df.sparkSession.createDataFrame(table)
