"""Vectorized extraction of words, character n-grams and word shingles."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from floorpulse.llm.batches import (
    to_byte_buffers,
    add_prefix_and_suffix,
    expand_indices,
    from_byte_buffers,
    sizes_to_offsets,
    run_starts,
)

WHOLE_WORD_ORDER = 0  # Sentinel n-gram order for the whole word.

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def read_lanes(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[start] << (8 * np.maximum(start + 8 - end, 0)).astype(
            np.uint64
        )

    lengths = ends - starts
    hashes = mix64(read_lanes(starts, ends)) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    span, lane = expand_indices((lengths[long_spans] - 1) // 8)
    span, lane = long_spans[span], lane + 1
    tail_hashes = (
        mix64(read_lanes(starts[span] + 8 * lane, ends[span]))
        + lane.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    np.add.at(hashes, span, mix64(tail_hashes))
    return mix64(hashes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string with ``hash_spans``. Strings must be non-empty."""
    data, offsets = to_byte_buffers(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words and per-text offsets."""
    data, offsets = to_byte_buffers(texts)
    return _extract_word_runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased runs of Unicode letters and marks, and per-text offsets."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM]", " ")
    data, offsets = to_byte_buffers(pc.utf8_lower(cleaned))
    return _extract_word_runs(
        data, offsets, (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle of ``width`` consecutive words, and per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words yields one shingle of all its words, and a text with no words yields none.
    """
    words, offsets = spaced_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    # Zero-pad each text so that a short text's shingle doesn't extend into the next text.
    word_to_text = np.repeat(np.arange(len(texts)), n_words)
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + width * word_to_text] = hash_strings(words)
    hashes = padded[:-width]
    for step in range(1, width):
        hashes = hashes * _GOLDEN_RATIO_64 + padded[step : step - width]
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_idx, position = expand_indices(counts)
    return mix64(
        hashes[offsets[text_idx] + width * text_idx + position]
    ), sizes_to_offsets(counts)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_shingles``, but each text's hashes are signed, deduplicated and sorted."""
    hashes, offsets = hash_shingles(texts, width)
    hashes = hashes.view(np.int64)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    unique_idx = run_starts(hashes, np.repeat(np.arange(len(texts)), np.diff(offsets)))
    return hashes[unique_idx], np.searchsorted(unique_idx, offsets)


def ngrams(word: Column, orders: Iterable[int]) -> Column:
    """Pad a word with spaces and return its character n-grams as (``order``, ``gram``) structs."""
    padded = concat(lit(" "), word, lit(" "))

    def extract_ngrams(order: int) -> Column:
        grams = regexp_extract_all(padded, lit(f"(?=(.{{{order}}}))."))
        return transform(
            array(padded) if order == WHOLE_WORD_ORDER else grams,
            lambda gram: struct(lit(order).alias("order"), gram.alias("gram")),
        )

    return concat(*map(extract_ngrams, orders))


def ngram_keys(table: pa.Table) -> np.ndarray:
    """Hash each row's ``order`` and ``gram`` into the key that ``keyed_ngrams`` produces."""
    orders = table["order"].to_numpy().astype(np.uint64)
    return hash_strings(table["gram"].combine_chunks()) + orders


def keyed_ngrams(
    words: list[str], orders: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and 64-bit hash keys of the words' ``ngrams`` for each order."""
    data, offsets = to_byte_buffers(
        add_prefix_and_suffix(pa.array(words, pa.large_string()), b" ", b" ")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, offsets)
    for order in orders:
        if order == WHOLE_WORD_ORDER:
            yield np.arange(len(words)), hash_spans(data, offsets[:-1], offsets[1:])
        else:
            word_idx, position = expand_indices(
                np.maximum(np.diff(word_starts) - order + 1, 0)
            )
            starts = word_starts[word_idx] + position
            yield word_idx, hash_spans(
                data, char_offsets[starts], char_offsets[starts + order]
            ) + order


class WordCache:
    """Cache of expensive per-word binary values, holding up to ``capacity`` words."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable[bytes]], capacity: int = 500_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._values = pa.array([], pa.large_binary())

    def joined(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Concatenate the values of each text's words."""
        values, rows = self._look_up(words)
        data, value_offsets = to_byte_buffers(values.take(rows))
        return from_byte_buffers(data, value_offsets[offsets])

    def vectors(self, words: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the values as a float32 matrix with ``dim`` columns, and each word's row index."""
        values, rows = self._look_up(words)
        return to_byte_buffers(values)[0].view(np.float32).reshape(-1, dim), rows

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if len(self._words) > self._capacity:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            oldest = slice(self._capacity // 2)
            self._words, self._values = self._words[oldest], self._values[oldest]
        encoded = words.dictionary_encode()
        dictionary_idx = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        rows = np.full(len(encoded.dictionary), -1)
        rows[dictionary_idx[dictionary_idx >= 0]] = np.flatnonzero(dictionary_idx >= 0)
        cache_misses = encoded.dictionary.filter(rows < 0)
        rows[rows < 0] = len(self._words) + np.arange(len(cache_misses))
        if len(cache_misses):
            values = pa.array(
                self._compute(cache_misses.to_pylist()), pa.large_binary()
            )
            self._words = pa.concat_arrays([self._words, cache_misses])
            self._values = pa.concat_arrays([self._values, values])
        return self._values, rows[encoded.indices.to_numpy()]


def _extract_word_runs(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    is_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = data[is_word_byte]
    word_offsets = np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes))
    words = from_byte_buffers(word_bytes, word_offsets, is_text=True)
    return words, np.searchsorted(np.flatnonzero(is_start), offsets)
