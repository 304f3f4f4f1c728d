"""Flat NumPy views of Arrow batches for vectorized text processing in Spark tasks.

A ragged array is stored as flat values plus ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddsledger.functions.batches import Batches

# Bounds task memory, since intermediate arrays take about 20 times the size of the text.
_SLICE_BYTES = 2 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte class lookup table for ``token_spans``. ASCII whitespace (class 0) separates words.
WORD_BYTE_TABLE = np.ones(256, np.uint8)
WORD_BYTE_TABLE[[*range(0x09, 0x0E), 0x20]] = 0


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, treating nulls as empty lists."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def from_string_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string column, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into one binary value, which Spark transfers much faster than an array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_string_array(packed)
    return data.view(dtype), offsets // dtype.itemsize


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``_SLICE_BYTES`` each, without splitting any text."""
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)) + 1)
    num_slices = max(1, round(offsets[-1] / _SLICE_BYTES))
    for start, length in zip(
        *find_runs(offsets[:-1] * num_slices // max(offsets[-1], 1))
    ):
        yield slice(start, start + length)


def slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the size of ``text`` in each. An oversized text is kept intact."""
    for batch in batches:
        for rows in _iter_slices(batch["text"]):
            yield batch[rows]


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to size-bounded slices of ``texts`` and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[rows]) for rows in _iter_slices(texts)] or [func(texts)]
    )


def token_spans(
    data: np.ndarray, offsets: np.ndarray, byte_table: np.ndarray = WORD_BYTE_TABLE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts, stops and per-text offsets of same-class byte runs, skipping class 0."""
    byte_classes = byte_table.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    in_token = byte_classes > 0
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    return (
        starts,
        np.flatnonzero(is_boundary[1:] & in_token) + 1,
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block = block_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(mix64(block) + remaining.view(np.uint64))

    hashes = hash_blocks(starts, stops - starts)
    long_spans = np.flatnonzero(stops - starts > 8)
    tail_counts = (stops[long_spans] - starts[long_spans] - 1) >> 3
    positions = np.repeat(starts[long_spans], tail_counts) + 8 * concat_ranges(
        np.ones_like(tail_counts), tail_counts
    )
    tail_hashes = hash_blocks(
        positions, np.repeat(stops[long_spans], tail_counts) - positions
    )
    hashes[long_spans] += row_sums(
        tail_hashes, lengths_to_offsets(tail_counts), np.uint64
    )
    return hashes
