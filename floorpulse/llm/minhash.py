"""MinHash document signatures and near-duplicate detection with LSH banding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    size,
    substring,
    transform,
    xxhash64,
)

from floorpulse.llm.batches import from_byte_buffers, run_starts, sliced_udf
from floorpulse.llm.cells import (
    classes,
    build_profiles,
    find_spanning_edges,
    deduplicate_profiles,
)
from floorpulse.llm.count_tree import Similarity
from floorpulse.llm.postings import find_shared_postings
from floorpulse.llm.words import mix64, hash_shingles

_VALUE_TYPE = np.dtype(">u4")
_SHINGLES_PER_BLOCK = (
    32_768  # Small enough to stay in the CPU cache across all permutations.
)


@dataclass(frozen=True)
class MinHash:
    """MinHash signature generator. Signatures are comparable only if their settings match."""

    shingle_words: int = 5
    permutations: int = 128
    seed: int = 1

    def signature(self, text: Column) -> Column:
        """Return the binary signature of the full text: a four-byte minimum hash per permutation.

        Texts with the same shingles have the same signature. If the text is null or has no words,
        every bit of its signature is set.
        """
        return sliced_udf(self.sign, "binary")(coalesce(text.cast("string"), lit("")))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of matching values in two signatures."""
        value_bytes = _VALUE_TYPE.itemsize
        matches = F.filter(
            self._positions(value_bytes),
            lambda pos: substring(left, pos, value_bytes)
            == substring(right, pos, value_bytes),
        )
        return size(matches) / self.permutations

    def bands(self, signature: Column, band_size: int) -> Column:
        """Return an LSH bucket key for each band of ``band_size`` signature values."""
        band_bytes = band_size * _VALUE_TYPE.itemsize
        return transform(
            self._positions(band_bytes),
            lambda pos: xxhash64(pos, substring(signature, pos, band_bytes)),
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute signatures with strongly universal hashes ``(a * x + b) mod 2**64 div 2**32``."""
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        counters = (
            np.arange(2 * self.permutations, dtype=np.uint64) + (self.seed << 32) + 1
        )
        multipliers, addends = mix64(counters).reshape(2, -1)
        min_hashes = np.full(
            (len(texts), self.permutations), np.iinfo(np.uint64).max, np.uint64
        )
        for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
            block = slice(start, start + _SHINGLES_PER_BLOCK)
            keys = hashes[block] >> 32
            text_starts = run_starts(text_indices[block])
            permuted = np.empty_like(keys)
            block_minima = np.empty((self.permutations, len(text_starts)), np.uint64)
            for multiplier, addend, minima in zip(multipliers, addends, block_minima):
                np.multiply(keys, multiplier, out=permuted)
                permuted += addend
                np.minimum.reduceat(permuted, text_starts, out=minima)
            block_text_indices = text_indices[block][text_starts]
            min_hashes[block_text_indices] = np.minimum(
                min_hashes[block_text_indices], block_minima.T
            )
        signatures = (min_hashes >> 32).astype(_VALUE_TYPE)
        return from_byte_buffers(
            signatures.view(np.uint8), np.arange(len(texts) + 1) * signatures.strides[0]
        )

    def _positions(self, step: int) -> Column:
        """Return the 1-based start position of each complete ``step``-byte chunk of a signature."""
        max_start = self.permutations * _VALUE_TYPE.itemsize - step + 1
        return sequence(lit(1), lit(max_start), lit(step))


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    n_bands: int = 32,
    band_size: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` per row; see ``cells.classes``.

    Candidate pairs share a band and are verified by exact Jaccard similarity, so there are no
    false positives. A pair with similarity ``s`` is missed with probability
    ``(1 - s**band_size)**n_bands``: one pair in twenty million at 0.8 with the defaults.
    """
    hasher = MinHash(similarity.shingle_words, n_bands * band_size)
    signature = hasher.signature(col("text"))
    profiles = build_profiles(
        docs, similarity, signature=signature, n_votes=lit(n_bands)
    )

    def build_band_postings(df: DataFrame) -> DataFrame:
        keys = explode(hasher.bands(col("signature"), band_size))
        return df.select(col("doc_id").alias("holder"), keys.alias("key"))

    unique_profiles, duplicate_edges = deduplicate_profiles(profiles)
    postings = find_shared_postings(unique_profiles, build_band_postings)
    return classes(
        profiles,
        find_spanning_edges(docs, unique_profiles, postings, similarity).union(
            duplicate_edges
        ),
    )
