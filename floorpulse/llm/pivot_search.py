"""Exact top-k search by integer inner product, using precomputed distances to pivots.

By the triangle inequality, ``d(q, x) >= |d(q, p) - d(x, p)|`` for every pivot ``p``. The largest
of these lower bounds gives an upper bound on the score, since ``2 q.x = |q|² + |x|² - d(q, x)²``.
Candidates are scored in descending order of that bound until it falls below the k-th best score
(Micó, Oncina and Vidal, 1994). The pruning rate depends on the data, but results are always exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from floorpulse.llm.batches import expand_indices, iter_groups, map_batches
from floorpulse.operators.skew import top_n_per_group
from floorpulse.sources.storage import write_scratch_table

_INITIAL_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = (
    1e-9  # Relative to the squared norms; well above any rounding error in a bound.
)


@dataclass(frozen=True)
class PivotIndex:
    """Pivot vectors and a materialized table of ``vec_id``, ``vector`` and pivot ``distances``."""

    pivots: np.ndarray
    table: DataFrame


class PivotArrays(NamedTuple):
    """Pivot table rows as NumPy arrays. ``distances`` has one row per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    distances: np.ndarray


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the ``embedding`` quantized as ``floor(scale * x)``.

    Drops rows with a null id or embedding, a null or non-finite component, or a norm large enough
    that a score could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return embeddings.filter(col("vec_id").isNotNull() & (squared_norm < 9e18)).select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def build_index(
    vectors: DataFrame, n_pivots: int = 32, sample_size: int = 4096
) -> PivotIndex:
    """Index all rows from ``quantize_embeddings``, choosing pivots from ``sample_size`` of them."""
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    pivots = _select_farthest_pivots(
        _to_matrix(sample["vector"].combine_chunks()), n_pivots
    )
    return PivotIndex(pivots, _build_pivot_table(vectors, pivots))


def search(
    index: PivotIndex, queries: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Self-matches are excluded and ties go to the smaller id. Queries with fewer than ``k``
    candidates return all of them. Shorter vectors are zero-padded. Duplicate rows are separate
    candidates, and queries with the same id share one ranking. Both sides are hash-partitioned
    into blocks of about ``block_rows`` rows. A task holds one block from each side at a time, so
    neither side has to fit in memory.
    """
    query_table = _build_pivot_table(
        queries.select("vec_id", "vector").distinct(), index.pivots
    )
    n_query_blocks, n_row_blocks = (
        max(1, -(-df.count() // block_rows)) for df in (query_table, index.table)
    )
    tiles = _assign_tiles(
        query_table, True, _assign_block(n_query_blocks), _explode_blocks(n_row_blocks)
    ).unionByName(
        _assign_tiles(
            index.table,
            False,
            _explode_blocks(n_query_blocks),
            _assign_block(n_row_blocks),
        )
    )
    tile_keys = ["query_block", "row_block"]
    # Tiles are small but CPU-heavy, so set the partition count to stop AQE from coalescing them.
    partitioned = tiles.repartition(
        min(4 * n_query_blocks * n_row_blocks, 1 << 17), *tile_keys
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for tile in iter_groups(batches, tile_keys):
            yield from _search_tile(tile, k)

    matches = map_batches(
        partitioned.sortWithinPartitions(tile_keys),
        search_tiles,
        "query_id long, vec_id long, score long",
    )
    top_k = top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def search_top_k(
    query: PivotArrays, candidates: PivotArrays, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` ids and scores for one query, and the number of candidates scored."""
    distance_bounds = np.abs(candidates.distances - query.distances[:, None]).max(
        axis=0, initial=0
    )
    squared_norm_sums = candidates.squared_norms + query.squared_norms
    margin = _ROUNDING_TOLERANCE * (
        squared_norm_sums + query.distances.max(initial=0) ** 2
    )
    score_bounds = (squared_norm_sums - distance_bounds**2) / 2 + margin
    pending = np.argsort(-score_bounds)
    pending = pending[candidates.ids[pending] != query.ids]
    ids = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    n_scored = 0
    batch_size = max(k, _INITIAL_BATCH_SIZE)
    while len(pending):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_scores = candidates.vectors[batch] @ query.vectors
        n_scored = n_scored + len(batch)
        batch_size = 2 * batch_size
        if len(scores) == k:
            batch = batch[batch_scores >= scores[-1]]
            batch_scores = batch_scores[batch_scores >= scores[-1]]
        ids = np.append(ids, candidates.ids[batch])
        scores = np.append(scores, batch_scores)
        top_indices = np.lexsort((ids, -scores))[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
        pending = pending[score_bounds[pending] >= scores[-1]]
    return ids, scores, n_scored


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per pivot and one column per vector."""
    n_dims = max(vectors.shape[1], pivots.shape[1])
    vectors, pivots = (
        np.pad(matrix.astype(float), [(0, 0), (0, n_dims - matrix.shape[1])])
        for matrix in (vectors, pivots)
    )
    distances = [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    return np.reshape(distances, (len(pivots), len(vectors)))


def _search_tile(tile: pa.RecordBatch, k: int) -> Iterator[list]:
    vectors = _to_matrix(tile["vector"])
    ids = tile["vec_id"].to_numpy()
    squared_norms = np.square(vectors.astype(float)).sum(axis=1)
    distances = _to_matrix(tile["distances"]).T

    def select_rows(selector) -> PivotArrays:
        selected_distances = np.ascontiguousarray(distances[:, selector])
        return PivotArrays(
            ids[selector],
            vectors[selector],
            squared_norms[selector],
            selected_distances,
        )

    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    candidates = select_rows(~is_query)
    results = [
        search_top_k(select_rows(query_idx), candidates, k)
        for query_idx in np.flatnonzero(is_query)
    ]
    if results:
        match_ids, scores, _ = zip(*results)
        query_ids = np.repeat(ids[is_query], list(map(len, match_ids)))
        yield [query_ids, np.concatenate(match_ids), np.concatenate(scores)]


def _build_pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            distances = pivot_distances(_to_matrix(batch["vector"]), pivots)
            offsets = np.arange(len(batch) + 1) * len(pivots)
            yield [
                *batch.columns,
                pa.ListArray.from_arrays(offsets, distances.T.ravel()),
            ]

    schema = "vec_id long, vector array<long>, distances array<double>"
    table = map_batches(vectors.select("vec_id", "vector"), add_distances, schema)
    return write_scratch_table(table, "pivot-table")


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to ``n_pivots`` vectors by farthest-first traversal, starting from the origin."""
    pivot_indices = []
    min_distances = np.linalg.norm(sample.astype(float), axis=1)
    while len(pivot_indices) < n_pivots and min_distances.any():
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, pivot_distances(sample, sample[pivot_indices[-1:]])[0]
        )
    return sample[pivot_indices]


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[expand_indices(lengths)] = values
    return matrix


def _assign_tiles(
    table: DataFrame, is_query: bool, query_block: Column, row_block: Column
) -> DataFrame:
    block_cols = query_block.alias("query_block"), row_block.alias("row_block")
    return table.select("*", lit(is_query).alias("is_query"), *block_cols)


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
