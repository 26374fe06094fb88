"""Tokenize documents with a ``tokenizers`` vocabulary and split them into sequence-length chunks.

Token ids are stored as binary little-endian uint32 values, the format that training jobs read.
"""

import os
import re
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode
from tokenizers import Tokenizer

from floorpulse.llm.batches import (
    to_byte_buffers,
    add_prefix_and_suffix,
    expand_indices,
    from_byte_buffers,
    sizes_to_offsets,
    sliced_udf,
    text_or_empty,
)
from floorpulse.llm.words import WordCache, spaced_words

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_WORDS_PER_CALL = 512
_COMBINING_ACCENT_PATTERN = "[\u0300-\u036f]"
_PROBE_TEXT = " One two,  three\tIT'S\n\n4 5\x0b(six)\x0cse\u0301ven-eight\r\nΣ. "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def serialize_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian uint32 bytes."""
    return np.array(ids, ID_TYPE).tobytes()


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the ids into pieces of ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``.
    The last piece may be shorter, and a null or empty text yields one piece with only ``eos_id``.
    Duplicate rows and rows with a null ``doc_id`` are processed as usual. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        _Encoder(Path(tokenizer_file).read_bytes())
    )

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids_with_eos = add_prefix_and_suffix(
            encoder.value.encode(texts), b"", serialize_ids([eos_id])
        )
        data, offsets = to_byte_buffers(ids_with_eos)
        n_pieces = -(-np.diff(offsets) // (max_length * ID_BYTES))
        text_idx, piece_idx = expand_indices(n_pieces)
        piece_offsets = np.append(
            offsets[text_idx] + piece_idx * max_length * ID_BYTES, len(data)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(n_pieces), from_byte_buffers(data, piece_offsets)
        )

    pieces = sliced_udf(encode_and_split, "array<binary>", streamed=True)(
        text_or_empty()
    )
    return docs.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


class _Encoder:
    """Encodes each distinct word once if the vocabulary ignores case and spacing.

    Other vocabularies get whole texts. So do the few texts in which case can matter after all:
    those that spell out a special token, or hold an accent that has yet to be composed.
    """

    def __init__(self, definition: bytes):
        self._definition = definition

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._works_by_word:
            return self._whole(texts)
        ids = self._by_word(texts)
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pattern = "|".join(
            [
                _COMBINING_ACCENT_PATTERN,
                *(re.escape(token.content) for token in special_tokens),
            ]
        )
        needs_fallback = pc.match_substring_regex(texts, pattern, ignore_case=True)
        if needs_fallback.true_count:
            ids = pc.replace_with_mask(
                ids, needs_fallback, self._whole(texts.filter(needs_fallback))
            )
        return ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _works_by_word(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return self._by_word(probe) == self._whole(probe)

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(x, add_special_tokens=False)
            for x in texts.to_pylist()
        )
        return pa.array(
            [serialize_ids(encoding.ids) for encoding in encodings], pa.large_binary()
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        """Encode texts word by word, after lowercasing and splitting off trailing punctuation."""
        words, text_offsets = spaced_words(pc.ascii_lower(texts))
        data, offsets = to_byte_buffers(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[:-1] >= ord("a")) & (data[:-1] <= ord("z")) & (data[1:] < ord("0"))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = from_byte_buffers(data, boundaries, is_text=True)
        return self._cache.joined(
            parts, np.searchsorted(boundaries, offsets[text_offsets])
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded_words = []
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids, starts = serialize_ids(encoding.ids), [
                start for start, _ in encoding.offsets
            ]
            boundaries = (
                np.searchsorted(
                    starts, sizes_to_offsets([len(word) + 1 for word in batch])
                )
                * ID_BYTES
            )
            encoded_words += [
                ids[start:end] for start, end in pairwise(boundaries.tolist())
            ]
        return encoded_words
