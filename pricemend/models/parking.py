"""Spill frequently read arrays to files in the shared directory and memory-map them.

Tasks read these arrays hundreds of times. Data cached by Spark is copied from the JVM to Python on every pass,
which costs as much as the aggregation itself, so only a small serialized *handle* is cached.
Object stores cannot be memory-mapped; in that case the arrays are embedded in the handle.
"""

from __future__ import annotations

import gc
import mmap
import os
import pickle
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
from pyspark import cloudpickle

from pricemend.models.histograms import Chunk, Trees, update_residuals

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A chunk as cached by Spark: a handle to the data that is constant across trees, and the residuals.
CachedChunk = tuple[bytes, np.ndarray]

_ALIGNMENT = 64
# A task leaves far fewer objects than this, so only newly imported modules exceed the threshold.
_MAX_SEARCHED_OBJECTS = 20_000


def spill(value: Any, spill_dir: str | None) -> bytes:
    """Serialize ``value`` to a handle, writing its arrays to a new file if a mounted ``spill_dir`` is given."""
    buffers, slices, path = [], [], None
    payload = pickle.dumps(
        value, 5, buffer_callback=buffers.append if spill_dir else None
    )
    if buffers:
        os.makedirs(spill_dir, exist_ok=True)
        with open(path := f"{spill_dir}/{uuid.uuid4().hex}", "xb") as file:
            for buffer in buffers:
                offset = file.seek(-file.tell() % _ALIGNMENT, os.SEEK_CUR)
                slices.append(slice(offset, offset + file.write(buffer.raw())))
    return pickle.dumps((payload, path, slices))


def load_spilled(handle: bytes) -> Any:
    """Load a value saved by ``spill``. Its file stays memory-mapped, read-only, while its arrays are in use."""
    payload, path, slices = pickle.loads(handle)
    if not path:
        return pickle.loads(payload)
    with open(path, "rb") as file:
        view = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    return pickle.loads(
        payload, buffers=[view[buffer_slice] for buffer_slice in slices]
    )


def load_chunks(cached: Iterable[CachedChunk]) -> Iterator[Chunk]:
    """Yield complete chunks by loading the spilled data and appending the residuals."""
    _reduce_gc_overhead()
    for handle, residuals in cached:
        yield *load_spilled(handle), residuals


def update_cached_residuals(
    cached: Iterable[CachedChunk], sizes: Sequence[int], trees: Trees
) -> Iterator[CachedChunk]:
    """Return the ``cached`` chunks with their residuals updated for the predictions of ``trees``."""
    _reduce_gc_overhead()
    chunks = (
        (*load_spilled(handle), handle, residuals) for handle, residuals in cached
    )
    return (chunk[-2:] for chunk in update_residuals(chunks, sizes, trees))


def _reduce_gc_overhead() -> None:
    """Freeze a large heap: workers run a full GC after each task, which takes longer than a short training task."""
    if len(gc.get_objects()) > _MAX_SEARCHED_OBJECTS:
        gc.freeze()
