"""Exact Jaccard similarity self-join of documents on their word n-grams, using prefix filtering.

Under any global shingle ordering, two similar sets share a shingle in their prefixes. A set's
prefix length is one more than the number of shingles it could lose and still meet the threshold.
Documents are partitioned into cells by prefix shingle, so every similar pair is co-located in some
cell, where it is joined using an R-tree of count vectors. Rare shingles sort first to keep cells
small. To reduce shuffle volume, only shingles in the lowest hash range are ordered by frequency;
the rest follow in hash order.

Shingles are compared by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    every,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    to_json,
)

from floorpulse.llm import cells
from floorpulse.llm.batches import (
    expand_indices,
    sizes_to_offsets,
    sliced_udf,
    text_or_empty,
)
from floorpulse.llm.count_tree import Similarity
from floorpulse.llm.postings import find_shared_postings
from floorpulse.llm.words import shingle_sets
from floorpulse.operators.skew import broadcast_if_small
from floorpulse.sources.storage import write_scratch_table

_EXTRA_PREFIX_PERCENT = (
    20  # Percentage of a set, beyond its prefix, that is ordered by frequency.
)


def cluster_similar_documents(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` per row; see ``cells.classes``.

    Only ``doc_id`` and ``text`` are read.
    """
    profiles = _build_prefix_profiles(docs, similarity)
    unique_profiles, duplicate_edges = cells.deduplicate_profiles(profiles)
    edges = cells.find_spanning_edges(
        docs, unique_profiles, _get_shared_prefix_postings(unique_profiles), similarity
    )
    return cells.classes(profiles, edges.union(duplicate_edges))


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return all similar pairs as ids ``a`` and ``b`` with an ``is_copy`` flag.

    Documents with identical shingle sets are represented by their smallest id: each duplicate
    ``a`` is paired with that ``b`` and flagged. The remaining rows are all the similar pairs
    ``a`` < ``b`` between distinct sets.
    """
    unique_profiles, duplicate_edges = cells.deduplicate_profiles(
        _build_prefix_profiles(docs, similarity)
    )
    edges = cells.find_similar_edges(
        docs, unique_profiles, _get_shared_prefix_postings(unique_profiles), similarity
    )
    return edges.withColumn("is_copy", lit(False)).union(
        duplicate_edges.select("*", lit(True))
    )


def keep_one_per_class(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each cluster.

    If several rows share that id, one is kept. Rows with a null id are unclustered and all kept.
    """
    is_representative = col("doc_id") == col("component_id")
    duplicate_ids = write_scratch_table(
        cluster_similar_documents(docs, similarity)
        .groupBy("doc_id")
        .agg(count("*").alias("n_rows"), every(is_representative).alias("stays"))
        .filter("n_rows > 1 OR NOT stays"),
        "near-duplicates",
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    deduplicated_rows = (
        rows.join(
            broadcast_if_small(duplicate_ids.filter("stays")), "doc_id", "left_semi"
        )
        .groupBy("doc_id")
        .agg(max_by("row", to_json("row")))
    )
    return unique_rows.union(deduplicated_rows).select("row.*")


def _build_prefix_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Build each set's summary and ``keys``: ``n_votes`` prefix keys and ``n_spare`` extra keys."""
    ordered_percent = min(100 - similarity.percent + _EXTRA_PREFIX_PERCENT, 100)
    max_ordered_hash = 2**64 * ordered_percent // 100 - 2**63 - 1

    def profile_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, similarity.shingle_words)
        prefix_lengths = np.diff(offsets) * (100 - similarity.percent) // 100 + 1
        text_indices, positions = expand_indices(np.diff(offsets))
        is_key = (hashes <= max_ordered_hash) | (
            positions < prefix_lengths[text_indices]
        )
        n_keys = np.bincount(text_indices[is_key], minlength=len(texts))
        columns = cells.summarize_sets(hashes, offsets) | {
            "keys": pa.ListArray.from_arrays(sizes_to_offsets(n_keys), hashes[is_key]),
            "n_votes": prefix_lengths,
            "n_spare": n_keys - prefix_lengths,
        }
        return pa.record_batch(columns).to_struct_array()

    schema = f"{cells.SET_SUMMARY}, keys array<long>, n_votes int, n_spare int"
    profile_col = sliced_udf(profile_batch, schema, streamed=True)(text_or_empty())
    profiles = docs.select(col("doc_id").cast("long"), profile_col.alias("profile"))
    return write_scratch_table(profiles.select("doc_id", "profile.*"), "profiles")


def _get_shared_prefix_postings(profiles: DataFrame) -> DataFrame:
    """Return shared prefix postings, dropping each document's ``n_spare`` most frequent keys."""

    def build_postings(df: DataFrame) -> DataFrame:
        doc_id = col("doc_id").alias("holder")
        return df.select(doc_id, "n_spare", explode("keys").alias("key"))

    frequency_window = Window.partitionBy("holder").orderBy(
        desc("n_holders"), desc("home")
    )
    return (
        find_shared_postings(profiles, build_postings)
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") > col("n_spare"))
    )
