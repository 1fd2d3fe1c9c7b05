"""Helpers for processing text as flat arrays within a task, slice by slice to bound memory use."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.session import overridden

SLICE_BYTES = 2**20

# Fixed overhead added to each row's size, which caps the rows per slice even if all are empty.
_ROW_BYTES = 64


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Return each row's bytes as a zero-copy Arrow binary array."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths)])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def to_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """Convert a string or binary array to a ragged byte array; nulls become empty rows."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts or lists into row slices of up to ``slice_size`` bytes or items plus one row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    row_sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = run_starts(lengths_to_offsets(row_sizes)[:-1] // slice_size).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def limit_arrow_batch_size(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few slices, as the JVM and Python each buffer a batch."""
    conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}
    return overridden(df.sparkSession, conf)


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` per slice in an Arrow UDF; it must return one ``return_type`` per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield func(batch[row_slice])

    return F.arrow_udf(process_batches, return_type)(column)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash of each lowercased word in each text, splitting on ASCII whitespace."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    # Pad each text with eight spaces to terminate its last word and keep 8-byte reads in bounds.
    data, offsets = to_ragged_bytes(pc.binary_join_element_wise(lowered, " " * 8, ""))
    in_word = (data != 32) & (data - 9 > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    positions = np.repeat(starts - 8 * chunk_offsets[:-1], chunk_counts) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[positions]
    trimmed_chunks = chunks << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    prefix_sums = np.zeros(len(positions) + 1, np.uint64)
    np.cumsum(
        mix64(
            trimmed_chunks + remaining.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        ),
        out=prefix_sums[1:],
    )
    return RaggedArray(
        np.diff(prefix_sums[chunk_offsets]), np.searchsorted(starts, offsets)
    )
