"""Cluster documents that share blocking keys into groups of verified near duplicates.

A *cell* holds similarly sized documents that voted for the same ``home`` bucket (see ``postings``).
Their shingle sets are shuffled to the cell once and joined within a task by ``count_tree``, so
candidate pairs are never shuffled. A cell too large for one task is hash-partitioned into blocks,
which are compared pairwise. Each pair of blocks is a *tile*.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from floorpulse.llm.batches import (
    to_byte_buffers,
    from_byte_buffers,
    iter_groups,
    map_batches,
    slice_batches,
    sliced_udf,
    text_or_empty,
)
from floorpulse.llm.count_tree import CountVectors, Similarity
from floorpulse.llm.postings import find_shared_postings
from floorpulse.llm.words import shingle_sets
from floorpulse.operators.graph import connected_components
from floorpulse.operators.skew import (
    broadcast_if_small,
    join_lookup,
    with_group_aggregates,
)
from floorpulse.sources.storage import write_scratch_table

SET_SUMMARY = "n_shingles long, digest binary"

_BLOCK_SHINGLES = 1 << 20
_LEAST_WEIGHT = (
    512  # Minimum weight of a set in shingles, which bounds the members per block.
)
_TILE = ["home", "low_block", "high_block"]


def summarize_sets(tokens: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Compute the ``SET_SUMMARY`` columns from the output of ``shingle_sets``."""
    digests = [xxh3_128_digest(tokens[start:end]) for start, end in pairwise(offsets)]
    return {
        "n_shingles": pa.array(np.diff(offsets)),
        "digest": pa.array(digests, pa.binary()),
    }


def build_profiles(
    docs: DataFrame, similarity: Similarity, **extra_cols: Column
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``SET_SUMMARY`` and extra columns as a scratch table."""

    def summarize(texts: pa.Array) -> pa.Array:
        columns = summarize_sets(*shingle_sets(texts, similarity.shingle_words))
        return pa.record_batch(columns).to_struct_array()

    summary = sliced_udf(summarize, SET_SUMMARY)(text_or_empty())
    df = docs.withColumns({"summary": summary, **extra_cols})
    return write_scratch_table(
        df.select(col("doc_id").cast("long"), "summary.*", *extra_cols), "profiles"
    )


def deduplicate_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate profiles by shingle set, keeping the lowest ``doc_id``.

    Returns the retained profiles and edges from each duplicate ``a`` to its retained ID ``b``.
    Rows with a null ID or no shingles are excluded from both.
    """
    valid_df = profiles.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    min_ids = with_group_aggregates(
        valid_df.select("doc_id", "digest"), ["digest"], b=(F.min, "doc_id")
    )
    duplicates = write_scratch_table(
        min_ids.filter(col("doc_id") != col("b")), "copies"
    )
    deduped_df = valid_df.join(
        broadcast_if_small(duplicates.drop("b")), ["doc_id", "digest"], "left_anti"
    )
    return deduped_df, duplicates.select(col("doc_id").alias("a"), "b")


def find_similar_edges(
    docs: DataFrame, profiles: DataFrame, votes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return all similar document pairs ``a`` < ``b`` that voted for the same ``home``.

    ``votes`` identifies documents by ``holder``. ``profiles`` provides each document's
    ``n_shingles`` and ``n_votes``, its maximum possible number of votes.
    """
    members = _build_cell_members(docs, profiles, votes, similarity)
    tiles = _assign_tiles(members, _assign_block("n_blocks"), col("n_blocks"))
    return map_batches(
        tiles, partial(_find_tile_pairs, similarity), "a long, b long"
    ).distinct()


def find_spanning_edges(
    docs: DataFrame, profiles: DataFrame, votes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a few edges ``a``-``b`` per document, with the same components as ``find_similar_edges``.

    The first pass joins each block with itself and the cell's most central member. Members
    connected to that centre ("tight") need no further comparison with each other, so a dense
    cluster of any size takes linear work. The second pass compares only the remaining ("loose")
    members against all blocks.
    """

    def compute_label_updates(tiles: DataFrame) -> DataFrame:
        schema = "home long, doc_id long, label long"
        return map_batches(tiles, partial(_find_label_updates, similarity), schema)

    doc_id, centre = col("doc_id"), col("centre")
    members = _build_cell_members(docs, profiles, votes, similarity)
    assigned_block = array(_assign_block("n_blocks"))
    blocks = when(doc_id == centre, _index_range(col("n_blocks"))).otherwise(
        assigned_block
    )
    block_members = members.withColumn("label", doc_id).withColumn(
        "block", explode(blocks)
    )
    first_pass = write_scratch_table(
        compute_label_updates(_gathered(block_members, "block")), "links"
    )

    candidates = (
        members.filter("n_blocks > 1")
        .join(first_pass, ["home", "doc_id"], "left")
        .withColumn("label", coalesce("label", doc_id))
    )
    candidates = _with_block_counts(candidates)
    if not candidates.filter("n_loose > 1").isEmpty():
        candidates = _with_block_counts(
            _prune_unmatchable_members(candidates, similarity)
        )
    is_loose = col("label") != centre
    n_loose = col("n_loose")
    tiles = _assign_tiles(
        candidates,
        when(is_loose, _assign_block("n_loose")).otherwise(
            n_loose + _assign_block("n_tight")
        ),
        when(is_loose, n_loose + col("n_tight")).otherwise(n_loose),
    )
    return first_pass.union(compute_label_updates(tiles)).select(
        doc_id.alias("a"), col("label").alias("b")
    )


def classes(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each profile's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest reachable ID).

    Texts that are null or have no words match nothing. Rows with the same ID count as one
    document, which can match through any of its texts. Rows with a null ID have no component.
    """
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    return profiles.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def _build_cell_members(
    docs: DataFrame, profiles: DataFrame, votes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one row with ``shingles`` per document and cell, skipping single-document cells."""

    def serialize_shingles(texts: pa.Array) -> pa.Array:
        tokens, offsets = shingle_sets(texts, similarity.shingle_words)
        return from_byte_buffers(tokens, offsets * tokens.itemsize)

    # Centrality is the fraction of a document's votes that go to the bucket; a hash breaks ties.
    centrality = struct(
        col("count") / col("n_votes"), xxhash64("doc_id", "home"), "doc_id"
    )
    # Size classes are powers of four. Each set spans the classes down to its smallest possible match.
    size_bounds = col("n_shingles") * similarity.percent / 100, col("n_shingles")
    size_classes = sequence(*(floor(log2(size) / 2) for size in size_bounds))
    assignments = write_scratch_table(
        votes.groupBy(col("holder").alias("doc_id"), "home")
        .count()
        .join(profiles, "doc_id")
        .withColumn("size_class", explode(size_classes))
        .select(
            "doc_id",
            xxhash64("home", "size_class").alias("home"),
            greatest("n_shingles", lit(_LEAST_WEIGHT)).alias("weight"),
            centrality.alias("centrality"),
        ),
        "placements",
    )
    membership = struct(
        "home",
        "weight",
        col("best.doc_id").alias("centre"),
        _block_count(col("load")).alias("n_blocks"),
    )
    memberships = (
        with_group_aggregates(
            assignments, ["home"], load=(F.sum, "weight"), best=(F.max, "centrality")
        )
        .filter(col("load") > col("weight"))
        .groupBy("doc_id")
        .agg(collect_set(membership).alias("seats"))
    )
    shingles = sliced_udf(serialize_shingles, "binary", streamed=True)(text_or_empty())
    assigned_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .join(broadcast_if_small(write_scratch_table(memberships, "seats")), "doc_id")
        .select("doc_id", "seats", shingles.alias("shingles"))
    )
    return (
        write_scratch_table(assigned_docs, "shingle-sets")
        .filter(length("shingles") > 0)
        .select("doc_id", "shingles", inline("seats"))
    )


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Add each cell's loose and tight block counts, dropping cells with no loose members."""
    is_loose = col("label") != col("centre")
    weight = col("weight")
    counts = members.groupBy("home").agg(
        _block_count(F.sum(when(is_loose, weight))).alias("n_loose"),
        _block_count(F.sum(when(is_loose, 0).otherwise(weight))).alias("n_tight"),
    )
    return join_lookup(
        members.drop("n_loose", "n_tight"), counts.filter("n_loose > 0"), ["home"]
    )


def _prune_unmatchable_members(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Prune members from cells with multiple loose blocks, where comparison would be superlinear.

    Counts all shingles in those cells. A member is dropped if it has too many unique shingles to
    reach the threshold, either alone or combined with those of its best possible match. This
    filters out documents that only share a passage or a template.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "shingles"):
            data, offsets = to_byte_buffers(batch["shingles"])
            yield [
                batch["doc_id"].to_numpy().repeat(np.diff(offsets) // 8),
                data.view(np.int64),
            ]

    sets = write_scratch_table(
        members.filter("n_loose > 1").select("doc_id", "shingles").distinct(), "sets"
    )
    shared = find_shared_postings(
        sets, lambda df: map_batches(df, explode_shingles, "holder long, key long")
    )
    counts = write_scratch_table(
        shared.groupBy(col("holder").alias("doc_id")).count(), "shared-counts"
    )
    size = length("shingles") / 8
    n_shared = zeroifnull("count")
    percent = similarity.percent
    # Matching sets differ in at most (100 - percent) / (100 + percent) of their combined size.
    slack = (100 - percent) * size - (100 + percent) * (size - n_shared)
    with_counts = members.join(counts, "doc_id", "left")
    best_slack = with_counts.groupBy("home").agg(F.max(slack).alias("best_slack"))
    may_match = similarity.reached(n_shared, size, n_shared) & (
        slack + col("best_slack") >= 0
    )
    return join_lookup(with_counts, best_slack, ["home"]).filter(
        (col("n_loose") == 1) | may_match
    )


def _block_count(load: Column) -> Column:
    return ceil(load / _BLOCK_SHINGLES)


def _assign_block(n_blocks: str) -> Column:
    return pmod(xxhash64("home", "doc_id"), n_blocks)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _assign_tiles(members: DataFrame, block: Column, n_blocks: Column) -> DataFrame:
    """Pair each member's block with the first ``n_blocks`` blocks of its cell."""
    replicated_df = members.withColumn("block", block).withColumn(
        "met", explode(_index_range(n_blocks))
    )
    return _gathered(replicated_df, "met")


def _gathered(members: DataFrame, met: str) -> DataFrame:
    bounds = {"low_block": least("block", met), "high_block": greatest("block", met)}
    return members.withColumns(bounds).repartition(*_TILE).sortWithinPartitions(_TILE)


def _join_tile(
    tile: pa.RecordBatch, similarity: Similarity, labels: np.ndarray | None = None
) -> list[tuple[int, int]]:
    block = tile["block"].to_numpy()
    low, high = (np.flatnonzero(block == tile[side][0].as_py()) for side in _TILE[1:])
    if not (len(low) and len(high)):
        return []
    data, offsets = to_byte_buffers(tile["shingles"])
    return CountVectors(data.view(np.int64), offsets // 8, similarity).links(
        low, high, labels
    )


def _find_tile_pairs(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for tile in iter_groups(batches, _TILE):
        if pairs := _join_tile(tile, similarity):
            a, b = np.sort(tile["doc_id"].to_numpy()[np.array(pairs)]).T
            yield [a[a < b], b[a < b]]


def _find_label_updates(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield each tile's members whose component label changed; the centre's label takes precedence."""
    for tile in iter_groups(batches, _TILE):
        home, doc_ids, old_labels, centre = (
            tile[name].to_numpy() for name in ("home", "doc_id", "label", "centre")
        )
        labels = old_labels.copy()
        _join_tile(tile, similarity, labels)
        for label in labels[old_labels == centre][:1]:
            labels[labels == label] = centre[0]
        yield [column[labels != old_labels] for column in (home, doc_ids, labels)]
