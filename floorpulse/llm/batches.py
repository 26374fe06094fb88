"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded byte size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from floorpulse.session import is_local

SLICE_BYTES = 1024 * 1024

_MAX_BATCH_BYTES = 4_000_000
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, streamed: bool = False
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of string or binary values.

    With ``streamed``, each slice's result is yielded immediately, which suits large outputs.
    Without it, multiple calls in the same projection share a Python worker.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, end in bounded_ranges(byte_lengths(values)):
                yield func(values[start:end]).cast(arrow_type)
            release_memory()

    def apply_to_batch(values: pa.Array) -> pa.Array:
        return pa.chunked_array(apply_to_slices([values]), arrow_type).combine_chunks()

    _configure_workers(SparkSession.active())
    return arrow_udf(apply_to_slices if streamed else apply_to_batch, spark_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields sequences of columns in ``schema`` order."""
    spark_type = DataType.fromDDL(schema)
    arrow_schema = pa.schema(list(to_arrow_type(spark_type)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    _configure_workers(df.sparkSession)
    return df.mapInArrow(process_batches, spark_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices bounded by the byte size of ``column``."""
    for batch in batches:
        for start, end in bounded_ranges(byte_lengths(batch[column])):
            yield batch[start:end]


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by their integer keys. The caller must ensure groups are small."""
    parts, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if parts and key != current_key:
                yield _concat_batches(parts)
                parts = []
            current_key = key
            parts.append(batch[start:end])
    if parts:
        yield _concat_batches(parts)


def bounded_ranges(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose total size is at most ``limit``.

    An item larger than ``limit`` gets its own range.
    """
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a flattened array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent index and its position within that parent."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for column in columns:
        is_first[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_first)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, is_text: bool = False
) -> pa.Array:
    """Build an Arrow array without copying ``data``; the inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    arrow_type = pa.large_string() if is_text else pa.large_binary()
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def add_prefix_and_suffix(values: pa.Array, before: bytes, after: bytes) -> pa.Array:
    """Prepend ``before`` and append ``after`` to each value's bytes."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return pc.binary_join_element_wise(
        prefix, values.cast(pa.large_binary()), suffix, separator
    )


def release_memory() -> None:
    """Release unused memory so a reused worker does not retain peak Arrow and NumPy allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _configure_workers(spark: SparkSession) -> None:
    """Default to a small Arrow batch size and add this package to the workers' ``PYTHONPATH``.

    Each batch is held in both JVM and Python memory, and Spark's default is 64 MB. ``PYTHONPATH``
    is only updated in local mode; on a cluster, the package must be installed on the workers.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_MAX_BATCH_BYTES))
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
