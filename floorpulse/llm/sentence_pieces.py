"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Two characters can only be merged if they are adjacent in some vocabulary piece. Texts are split at
the other positions into chunks, mostly words, and each distinct chunk is encoded once. In every
Arrow batch, uncached chunks and one full text are validated against the sentencepiece library.
"""

import codecs
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from floorpulse.llm.batches import (
    to_byte_buffers,
    add_prefix_and_suffix,
    from_byte_buffers,
    sliced_udf,
    text_or_empty,
)
from floorpulse.llm.tokens import ID_BYTES, ID_TYPE, serialize_ids
from floorpulse.llm.words import WordCache

_SPACE = "▁"
_FENCE = "\U0010fffd"  # Chunk separator: the last private-use code point.
_CHUNKS_PER_CHECK = 128
_EACH_BAD_BYTE = "floorpulse.replace_each_byte"

codecs.register_error(_EACH_BAD_BYTE, lambda error: ("\ufffd", error.start + 1))


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``: the serialized token ids of ``text``, wrapped in BOS and EOS.

    Null text is treated as empty and yields only BOS and EOS. Rows are encoded independently.
    An existing ``ids`` column is overwritten; all other columns pass through.
    """
    return docs.withColumn(
        "ids", _apply_model_method(docs, model_file, PieceModel.encode, "binary")
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``: the text decoded from ``ids``. Null or empty ids yield an empty string."""
    ids = coalesce("ids", lit(b""))
    return df.withColumn(
        "decoded", _apply_model_method(df, model_file, PieceModel.decode, "string", ids)
    )


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Apply ``encode`` followed by ``decode`` in a single Python UDF."""
    result = _apply_model_method(
        docs, model_file, PieceModel.round_trip, "ids binary, decoded string"
    )
    return docs.withColumn("ids", result).withColumns(
        {"ids": col("ids.ids"), "decoded": col("ids.decoded")}
    )


def merge_symbols(chunk: str, costs: dict[str, float]) -> list[str]:
    """Split a chunk into pieces by applying BPE merges; ``costs`` are the negated piece scores.

    A heap holds the adjacent pairs that form a piece, ordered by best score, then leftmost. A
    symbol is the span from ``start`` to ``ends[start]``. Pairs invalidated by an earlier merge
    stay in the heap and are skipped when popped.
    """
    size, get_cost = len(chunk), costs.get
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    heap = [
        (cost, start, start + 1, start + 2)
        for start in range(size - 1)
        if (cost := get_cost(chunk[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (cost := get_cost(chunk[previous[start] : end])) is not None:
            heappush(heap, (cost, previous[start], start, end))
        if end < size and (cost := get_cost(chunk[start : ends[end]])) is not None:
            heappush(heap, (cost, start, end, ends[end]))
    return [chunk[start : ends[start]] for start in range(size) if ends[start]]


class PieceModel:
    """A BPE tokenizer. Raises ``ValueError`` on a mismatch with the sentencepiece library."""

    def __init__(self, model_proto: bytes):
        self._definition = model_proto

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the serialized token ids of each text, wrapped in BOS and EOS."""
        processor = self._library
        raw_texts = texts.to_pylist()
        normalized = pa.array(
            [processor.normalize(text) for text in raw_texts], pa.large_string()
        )
        ids = self._cache.joined(*self._chunks(normalized))
        _check_matches_library(
            ids[0].as_py(), serialize_ids(processor.encode(raw_texts[0]))
        )
        return add_prefix_and_suffix(
            ids,
            serialize_ids([processor.bos_id()]),
            serialize_ids([processor.eos_id()]),
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of serialized token ids, replacing invalid UTF-8 bytes with U+FFFD."""
        data, offsets = to_byte_buffers(encoded)
        rows = np.split(data.view(ID_TYPE), offsets[1:-1] // ID_BYTES)
        texts = list(map(self._decode_row, rows))
        _check_matches_library(texts[0], self._library.decode(rows[0].tolist()) or "")
        return pa.array(texts, pa.large_string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _chunks(self, normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = to_byte_buffers(normalized)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return from_byte_buffers(data, bounds, is_text=True), np.searchsorted(
            bounds, offsets
        )

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        costs, get_id = self._costs, self._ids.get
        encoded = []
        for chunk in chunks:
            pieces = merge_symbols(chunk, costs)
            ids = list(map(get_id, pieces))
            encoded.append(
                serialize_ids(self._with_byte_fallback(pieces) if None in ids else ids)
            )
        self._check_chunks(chunks, encoded)
        return encoded

    def _check_chunks(self, chunks: list[str], encoded: list[bytes]) -> None:
        """Validate chunks against the library, joining them with an out-of-vocabulary separator."""
        separator = serialize_ids(self._with_byte_fallback([_FENCE]))
        prefix = serialize_ids(self._library.encode(_FENCE))
        for batch in batched(zip(chunks, encoded), _CHUNKS_PER_CHECK):
            texts, ids = zip(*batch)
            expected = serialize_ids(
                self._library.encode(_FENCE.join(["", *texts, ""]))
            )
            _check_matches_library(prefix + separator.join([*ids, b""]), expected)

    def _with_byte_fallback(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
        return ids

    def _decode_row(self, ids: np.ndarray) -> str:
        data, ends = to_byte_buffers(self._surfaces.take(ids))
        # Control tokens decode to nothing, but a multi-byte character cannot span one.
        bounds = [0, *ends[1:][ends[1:] == ends[:-1]].tolist(), len(data)]
        parts = (data[start:end].tobytes() for start, end in pairwise(bounds))
        text = "".join(part.decode(errors=_EACH_BAD_BYTE) for part in parts)
        return text[self._has_added_space(ids) :]

    def _has_added_space(self, ids: np.ndarray) -> bool:
        """Return whether the first non-control piece starts with the dummy prefix space."""
        processor = self._library
        pieces = (
            processor.id_to_piece(i)
            for i in map(int, ids)
            if not processor.is_control(i)
        )
        return self._adds_space and next(pieces, "").startswith(_SPACE)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _adds_space(self) -> bool:
        return self._library.normalize("a").startswith(_SPACE)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_chunks)

    @cached_property
    def _ids(self) -> dict[str, int]:
        processor = self._library
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        return {
            processor.id_to_piece(i): i
            for i in range(processor.get_piece_size())
            if not any(is_special(i) for is_special in special_token_checks)
        }

    @cached_property
    def _costs(self) -> dict[str, float]:
        return {piece: -self._library.get_score(i) for piece, i in self._ids.items()}

    @cached_property
    def _byte_ids(self) -> list[int]:
        return [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of byte pairs that span a character boundary and occur in no piece."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        data, offsets = to_byte_buffers(pa.array(list(self._ids)))
        interior_idx = np.setdiff1d(np.arange(len(data)), offsets)
        separable[data[interior_idx - 1], data[interior_idx]] = False
        return separable.ravel()

    @cached_property
    def _surfaces(self) -> pa.Array:
        processor = self._library
        surfaces = [b""] * processor.get_piece_size()
        for piece, i in self._ids.items():
            surfaces[i] = piece.replace(_SPACE, " ").encode()
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        return pa.array(surfaces, pa.large_binary())


def _apply_model_method(
    df: DataFrame,
    model_file: str,
    method,
    return_type: str,
    column: Column | None = None,
):
    """Broadcast the model and apply ``method`` as a UDF to ``column`` (``text`` by default)."""
    model = df.sparkSession.sparkContext.broadcast(
        PieceModel(Path(model_file).read_bytes())
    )
    model_udf = sliced_udf(
        lambda values: method(model.value, values), return_type, streamed=True
    )
    return model_udf(text_or_empty() if column is None else column)


def _check_matches_library(actual, expected) -> None:
    if actual != expected:
        raise ValueError(
            "the result differs from the sentencepiece library's; "
            "only merge-type models with byte fallback are supported"
        )
