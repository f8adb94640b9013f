"""Utilities for rebatching Arrow record batches within a task and for indexing ragged arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Sized so that the working arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 64


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total weight below ``limit`` plus its first element's weight."""
    return pairwise(run_offsets(np.cumsum(weights, dtype=np.int64) // limit).tolist())


def split_by_text_size(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return index ranges covering about ``max_bytes`` each, without splitting any text."""
    return split_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def rebatch_by_text_size(
    batches: Batches, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for start, end in split_by_text_size(batch["text"], max_bytes):
            yield batch[start:end]


def group_batches_by_key(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Return each value of ``key`` with an iterator over its batch slices. Input must be sorted by ``key``."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key].to_numpy()).tolist())
    )
    return groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())


def rebatch_on_key_boundaries(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no value of ``key`` spans two batches. Input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to a list column with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert a list column to a matrix. Every list must have ``width`` elements."""
    return column.flatten().to_numpy().reshape(-1, width)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``to_lists``, but pack each row as raw bytes, which Spark transfers much faster."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and row offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
