"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A *window* is a ``min_bytes``-byte substring of one text. A suffix array of the whole corpus would
not fit in one task, so windows are first partitioned such that identical ones are co-located:

1. Each window is keyed by its minimizer, the minimum hash of its long substrings. The key depends
   only on content and is usually shared by adjacent windows. Keys that occur once are pruned.
2. The remaining windows are shuffled to their key's bucket (``home``), identified by one of the
   key's locations. Adjacent windows usually share a bucket and are shuffled as one text *segment*.
3. A suffix array over the segments of one or more buckets sorts identical windows together.
4. Oversized buckets are split into parts. Each part's suffix array also yields a list of its
   distinct windows, and these lists are merged by 128-bit digest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    inline,
    length,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from floorpulse.functions.evaluation import let
from floorpulse.llm.batches import (
    to_byte_buffers,
    expand_indices,
    from_byte_buffers,
    iter_groups,
    map_batches,
    run_starts,
    slice_batches,
    text_or_empty,
)
from floorpulse.llm.postings import find_shared_postings
from floorpulse.llm.suffix_array import build_suffix_array
from floorpulse.llm.words import mix64
from floorpulse.operators.skew import broadcast_if_small, join_lookup
from floorpulse.session import get_fixed_partition_count
from floorpulse.sources.storage import write_scratch_table

# The checksum distinguishes different texts with a duplicate or null id.
_TEXT_KEY_COLUMNS = ["doc_id", "checksum"]
_SPAN_SCHEMA = "doc_id long, checksum int, start int, end int"
_WINDOW_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S16"),
        ("doc_id", "i8"),
        ("checksum", "i4"),
        ("start", "i4"),
        ("is_alone", "?"),
    ]
)

_HOME_BITS = 12  # Each bucket (``home``) corresponds to a 4 KiB block of a text.
_SECTION_BITS = 16  # Caps runs and segments at roughly 64 KiB, even in periodic text.
_WINDOWS_PER_BLOCK = 1 << 15  # Small enough to fit in the CPU cache.
_SUFFIX_ARRAY_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def mark_repeats(
    docs: DataFrame, min_bytes: int, part_bytes: int = 1 << 20
) -> DataFrame:
    """Add ``repeats``: the maximal spans of ``text`` covered by repeated windows.

    A span has zero-based ``start`` and ``end`` offsets in UTF-8 bytes. A window is repeated if it
    also occurs at any other position in any row, even an overlapping one. Every occurrence is
    marked, so duplicate rows are marked in full. Null, empty and short texts have no spans.
    ``doc_id`` may be duplicated or null. An existing ``repeats`` column is overwritten; all other
    columns pass through. ``part_bytes`` bounds task memory and does not affect the result.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    content = text_or_empty().cast("binary")
    texts = docs.select(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc_id"),
        F.hash(content).alias("checksum"),
        content.alias("bytes"),
        struct("*").alias("row"),
    )
    segments = _find_candidate_segments(texts.drop("row"), min_bytes, part_bytes)
    spans = (
        _merge_overlapping_ranges(_find_repeated_spans(segments, min_bytes))
        .groupBy(_TEXT_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
    marked = texts.join(
        broadcast_if_small(write_scratch_table(spans, "repeats")),
        _TEXT_KEY_COLUMNS,
        "left",
    )
    row = col("row").withField("repeats", coalesce("spans", array()))
    return marked.select(row.alias("row")).select("row.*")


def text_bytes_outside_spans(spans: Column) -> Column:
    """Return the bytes of ``text`` outside the sorted spans. May split multi-byte characters."""
    return let(
        text_or_empty().cast("binary"), lambda content: _remove_spans(content, spans)
    )


def remove_repeats(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Apply ``mark_repeats`` and remove the marked spans from ``text``. Null text stays null.

    Partially repeated characters are kept, so the text remains valid UTF-8.
    """

    def strip_repeats(content: Column) -> Column:
        def is_char_boundary(position: Column) -> Column:
            return ~substring(content, position + 1, 1).between(b"\x80", b"\xbf")

        def find_boundary(position: Column, direction: int) -> Column:
            candidates = array(*(position + direction * step for step in range(4)))
            return coalesce(get(F.filter(candidates, is_char_boundary), 0), position)

        def shrink_to_boundaries(span: Column) -> Column:
            start = find_boundary(span["start"], 1)
            end = find_boundary(span["end"], -1)
            return struct(start.alias("start"), end.alias("end"))

        return _remove_spans(content, transform("repeats", shrink_to_boundaries)).cast(
            "string"
        )

    text = when(
        F.size("repeats") > 0, let(text_or_empty().cast("binary"), strip_repeats)
    )
    return mark_repeats(docs, min_bytes).withColumn("text", coalesce(text, "text"))


def _remove_spans(content: Column, spans: Column) -> Column:
    pieces = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(content)),
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return concat_ws("", pieces).cast("binary")


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, part_bytes: int
) -> DataFrame:
    """Return the segments that may contain repeated windows, with their offset, bucket and part."""

    def build_postings(df: DataFrame) -> DataFrame:
        runs = map_batches(
            df, partial(_find_minimizer_runs, min_bytes), f"{_SPAN_SCHEMA}, key long"
        )
        block_id = shiftleft("doc_id", 24).bitwiseOR(shiftright("start", _HOME_BITS))
        return runs.withColumn("holder", block_id)

    def extract_segments(content: Column) -> Column:
        def with_bytes(extent: Column) -> Column:
            size = extent["end"] - extent["start"] + min_bytes - 1
            return extent.withField(
                "bytes", substring(content, extent["start"] + 1, size)
            )

        return transform("extents", with_bytes)

    n_bytes = col("end") - col("start") + min_bytes - 1
    section = shiftright("start", _SECTION_BITS)
    shared_postings = find_shared_postings(texts, build_postings).withColumn(
        "section", section
    )
    extents = write_scratch_table(
        _merge_overlapping_ranges(shared_postings, "home", "section"), "stretches"
    )
    part_counts = extents.groupBy("home").agg(
        ceil(F.sum(n_bytes) / part_bytes).alias("n_parts")
    )
    extent = struct(
        "home", coalesce("n_parts", lit(1)).alias("n_parts"), "start", "end"
    )
    extents_by_text = (
        join_lookup(extents, part_counts.filter("n_parts > 1"), ["home"], "left")
        .groupBy(_TEXT_KEY_COLUMNS)
        .agg(collect_list(extent).alias("extents"))
    )
    return (
        texts.join(
            broadcast_if_small(write_scratch_table(extents_by_text, "stretches")),
            _TEXT_KEY_COLUMNS,
        )
        .select(*_TEXT_KEY_COLUMNS, inline(let(col("bytes"), extract_segments)))
        .withColumn("part", pmod(xxhash64(*_TEXT_KEY_COLUMNS, "start"), "n_parts"))
        .drop("end")
    )


def _find_repeated_spans(segments: DataFrame, min_bytes: int) -> DataFrame:
    def repartition_and_sort(df: DataFrame) -> DataFrame:
        # CPU cost per byte is high here, so Spark must not coalesce partitions by size.
        repartitioned = df.repartition(
            get_fixed_partition_count(df.sparkSession), "home", "part"
        )
        return repartitioned.sortWithinPartitions("home", "part")

    schema = f"{_SPAN_SCHEMA}, home long, part long, windows binary"
    search_output = map_batches(
        repartition_and_sort(segments), partial(_search_buckets, min_bytes), schema
    )
    results = write_scratch_table(search_output, "repeated-windows")
    window_lists = results.filter(col("home").isNotNull()).select(
        "home", "part", "windows"
    )
    cross_part_spans = map_batches(
        repartition_and_sort(window_lists),
        partial(_find_cross_partition_repeats, min_bytes),
        _SPAN_SCHEMA,
    )
    return (
        results.filter(col("home").isNull())
        .select(cross_part_spans.columns)
        .union(cross_part_spans)
    )


def _merge_overlapping_ranges(ranges: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge overlapping or adjacent ranges, grouped by text and ``extra_keys``."""
    keys = [*_TEXT_KEY_COLUMNS, *extra_keys]
    window_spec = Window.partitionBy(keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_range_start = when(coalesce(prev_max_end, lit(-1)) < col("start"), col("start"))
    return (
        ranges.repartition(*_TEXT_KEY_COLUMNS)
        .withColumn("opening", new_range_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )


def _find_minimizer_runs(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield each text's runs of windows sharing a minimizer, as ranges of window start offsets."""
    for batch in slice_batches(batches, "bytes"):
        data, offsets = to_byte_buffers(batch["bytes"])
        if len(data) < min_bytes:
            continue
        changes, keys = _find_minimizer_changes(data, min_bytes)
        window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
        bounds = np.sort(np.concatenate([changes, offsets, window_ends]))
        bounds = bounds[run_starts(bounds)]
        text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        fits_in_text = bounds[:-1] < window_ends[text_idx]
        starts, ends, text_idx = (
            bounds[:-1][fits_in_text],
            bounds[1:][fits_in_text],
            text_idx[fits_in_text],
        )
        run_keys = keys[np.searchsorted(changes, starts, "right") - 1].view(np.int64)
        starts = starts - offsets[text_idx]
        ends = ends - offsets[text_idx]
        # Two consecutive runs already prove a key is shared, so merge any more into the second.
        group_starts = run_starts(text_idx, run_keys, starts >> _SECTION_BITS)
        first_idx = np.flatnonzero(
            expand_indices(np.diff(group_starts, append=len(text_idx)))[1] < 2
        )
        last_idx = np.append(first_idx, len(text_idx))[1:] - 1
        text_keys = [
            batch[name].take(text_idx[first_idx]) for name in _TEXT_KEY_COLUMNS
        ]
        yield [*text_keys, starts[first_idx], ends[last_idx], run_keys[first_idx]]


def _find_minimizer_changes(data: np.ndarray, min_bytes: int) -> list[np.ndarray]:
    """Return the window offsets at which the minimizer changes, and each new minimizer's hash.

    Identical substrings at different positions count as different minimizers, so that closely
    spaced repeats within a text fall into separate runs and their key is counted twice.
    """
    substring_bytes = min_bytes - min_bytes // 3
    substrings_per_window = min_bytes - substring_bytes + 1
    results = []
    for start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BLOCK):
        # Blocks overlap by one window so that a run can cross a block boundary.
        block = data[start : start + _WINDOWS_PER_BLOCK + min_bytes]
        hashes = mix64(np.ndarray(len(block) - 7, "<u8", block, strides=1))
        for step in _doubling_steps(8, substring_bytes):
            hashes = (
                hashes[:-step] ^ (hashes[:-step] >> 29)
            ) * _HASH_MULTIPLIER + hashes[step:]
        index_bits = len(hashes).bit_length()
        indexed_hashes = hashes >> index_bits << index_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, substrings_per_window):
            indexed_hashes = np.minimum(indexed_hashes[:-step], indexed_hashes[step:])
            hashes = np.minimum(hashes[:-step], hashes[step:])
        changes = run_starts(indexed_hashes, hashes)[start > 0 :]
        results.append((start + changes, hashes[changes]))
    return list(map(np.concatenate, zip(*results)))


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _search_buckets(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Search buckets for repeats, batching whole parts to amortize the suffix array overhead."""
    parts, size = [], 0
    for part in iter_groups(batches, ["home", "part"]):
        if parts and size + part["bytes"].nbytes > _SUFFIX_ARRAY_BYTES:
            yield from _search(pa.concat_batches(parts), min_bytes)
            parts, size = [], 0
        parts.append(part)
        size += part["bytes"].nbytes
    if parts:
        yield from _search(pa.concat_batches(parts), min_bytes)


def _search(segments: pa.RecordBatch, min_bytes: int) -> Iterator[list]:
    """Yield the repeated spans in ``segments``, then the distinct windows of split buckets."""
    encoded = segments["bytes"].dictionary_encode()
    row_to_content = encoded.indices.to_numpy()
    data, offsets = to_byte_buffers(encoded.dictionary)
    byte_to_content = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )

    windows = build_suffix_array(data)
    windows = windows[windows + min_bytes <= offsets[1:][byte_to_content[windows]]]
    is_first = _differs_from_previous(data, windows, min_bytes)
    group_ids = is_first.cumsum() - 1
    occurrences = np.bincount(
        group_ids, np.bincount(row_to_content)[byte_to_content[windows]]
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[windows] = occurrences[group_ids] > 1

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    first_run = np.searchsorted(starts, offsets)
    row, run = expand_indices(np.diff(first_run)[row_to_content])
    run += first_run[row_to_content[row]]
    shift = segments["start"].to_numpy() - offsets[row_to_content]
    text_keys = [segments[name].take(row) for name in _TEXT_KEY_COLUMNS]
    spans = [starts[run] + shift[row], ends[run] + shift[row] + min_bytes - 1]
    yield [*text_keys, *spans, *[pa.nulls(len(row))] * 3]

    distinct_starts = np.sort(windows[is_first])
    row = np.unique(row_to_content, return_index=True)[1][
        byte_to_content[distinct_starts]
    ]
    is_split = segments["n_parts"].to_numpy()[row] > 1
    distinct_starts, row = distinct_starts[is_split], row[is_split]
    entries = np.empty(len(distinct_starts), _WINDOW_ENTRY_DTYPE)
    raw = data.tobytes()
    digests = (
        xxh3_128_digest(raw[start : start + min_bytes])
        for start in memoryview(distinct_starts)
    )
    entries["digest"] = np.fromiter(digests, "S16", len(distinct_starts))
    entries["start"], entries["is_alone"] = (
        distinct_starts + shift[row],
        ~is_repeated[distinct_starts],
    )
    yield _partition_by_digest(entries, segments.drop_columns("bytes").take(row))


def _differs_from_previous(
    data: np.ndarray, windows: np.ndarray, min_bytes: int
) -> np.ndarray:
    contents = sliding_window_view(data, min_bytes)
    step = 1 + _SUFFIX_ARRAY_BYTES // min_bytes
    differs = np.ones(len(windows), bool)
    for start in range(1, len(windows), step):
        chunk = contents[windows[start - 1 : start + step]]
        differs[start : start + step] = (chunk[1:] != chunk[:-1]).any(axis=1)
    return differs


def _partition_by_digest(entries: np.ndarray, source_rows: pa.RecordBatch) -> list:
    """Hash-partition each bucket's windows into ``n_parts`` lists, co-locating identical ones."""
    for name in _TEXT_KEY_COLUMNS:
        entries[name] = source_rows[name].to_numpy()
    bucket = source_rows["home"].to_numpy()
    part = (
        entries["digest"].astype("S8").view(np.int64)
        % source_rows["n_parts"].to_numpy()
    )
    order = np.lexsort((part, bucket))
    starts = run_starts(bucket[order], part[order])
    offsets = np.append(starts, len(order)) * _WINDOW_ENTRY_DTYPE.itemsize
    window_lists = from_byte_buffers(entries[order].view(np.uint8), offsets)
    return [
        *[pa.nulls(len(starts))] * 4,
        bucket[order[starts]],
        part[order[starts]],
        window_lists,
    ]


def _find_cross_partition_repeats(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the spans of windows that are unique within their part but also occur in another."""
    for group in iter_groups(batches, ["home", "part"]):
        entries = to_byte_buffers(group["windows"])[0].view(_WINDOW_ENTRY_DTYPE)
        _, inverse, counts = np.unique(
            entries["digest"], return_inverse=True, return_counts=True
        )
        matches = entries[entries["is_alone"] & (counts[inverse] > 1)]
        yield [
            *(matches[name].copy() for name in (*_TEXT_KEY_COLUMNS, "start")),
            matches["start"] + min_bytes,
        ]
