"""Pack binned rows into columnar NumPy arrays for storage and distribution to training tasks.

Most features have about ten bins, so several share one 16-bit code and a row takes about 60 bytes.
"""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from pricemend.models.histograms import Chunk, bundled
from pricemend.models.parking import spill

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_SCHEMA = "role string, codes binary, keys binary, labels binary"
# ``cost`` is the number of additions per pass. ``fixed`` is the spill handle for the immutable data; see ``parking``.
CHUNK_SCHEMA = (
    "name string, is_hidden boolean, cost bigint, fixed binary, labels binary"
)

_MAX_CODES = 2048
_CHUNK_ROWS = 120_000


class FeaturePacking:
    """Assigns features to groups that share a code, based on each feature's bin ``edges``."""

    def __init__(self, edges: Iterable[Sequence[float]]) -> None:
        self.edges = [np.array(feature_edges) for feature_edges in edges]
        self.sizes = n_bins = [len(feature_edges) + 1 for feature_edges in self.edges]
        self.groups: list[list[int]] = []
        for feature in sorted(range(len(n_bins)), key=lambda feature: -n_bins[feature]):
            eligible_groups = [
                group
                for group in self.groups
                if math.prod(self._shape([*group, feature])) <= _MAX_CODES
            ]
            if eligible_groups:
                eligible_groups[0].append(feature)
            else:
                self.groups.append([feature])

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each batch of ``key``, ``role``, ``label`` and non-null features into a ``PIECE_SCHEMA`` row per role."""
        for batch in batches:
            keys, roles, labels, *features = batch.columns
            bins = np.array(
                [
                    edges.searchsorted(column.to_numpy(), "right")
                    for edges, column in zip(self.edges, features)
                ]
            )
            codes = np.uint16(
                [
                    np.ravel_multi_index(bins[group], self._shape(group))
                    for group in self.groups
                ]
            )
            arrays, roles = (
                codes,
                np.uint32(keys.to_numpy() >> 32),
                labels.to_numpy(),
            ), roles.dictionary_encode()
            for role_index, role in enumerate(roles.dictionary.to_pylist()):
                row_indices = np.flatnonzero(roles.indices.to_numpy() == role_index)
                buffers = (
                    [array.take(row_indices, axis=-1).tobytes()] for array in arrays
                )
                yield pa.record_batch(
                    [[role], *buffers], ["role", "codes", "keys", "labels"]
                )

    def joined(self, pieces: Iterable[Sequence]) -> Iterator[Chunk]:
        """Merge ``PIECE_SCHEMA`` rows into chunks of the target size, using the labels as initial residuals."""
        pending = []
        for role, *buffers in pieces:
            codes, keys, labels = map(
                np.frombuffer, buffers, (np.uint16, np.uint32, float)
            )
            pending.append(
                (
                    codes.reshape(-1, len(keys)),
                    keys,
                    np.full(len(keys), role != "early_stop"),
                    labels,
                )
            )
            if sum(len(piece[1]) for piece in pending) >= _CHUNK_ROWS:
                yield self._chunk(pending)
                pending.clear()
        if pending:
            yield self._chunk(pending)

    def stored(
        self, batches: Iterable[pa.RecordBatch], is_hidden: bool, spill_dir: str | None
    ) -> Iterator[pa.RecordBatch]:
        """Convert pieces, either all masked or all unmasked, to ``CHUNK_SCHEMA`` rows spilled to ``spill_dir``."""
        for *immutable_fields, labels in self.joined(
            piece.values() for batch in batches for piece in batch.to_pylist()
        ):
            cost = sum(
                codes.size + bin_lookup.size
                for _, codes, bin_lookup in immutable_fields[0]
            )
            row = {"name": uuid.uuid4().hex, "is_hidden": is_hidden, "cost": cost}
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    | {
                        "fixed": spill(immutable_fields, spill_dir),
                        "labels": spill(labels, spill_dir),
                    }
                ]
            )

    def _chunk(self, pieces: Sequence[tuple]) -> Chunk:
        codes, keys, is_train, labels = map(np.hstack, zip(*pieces))
        bins = np.empty((len(self.sizes), len(keys)), np.uint16)
        for group_codes, group in zip(codes, self.groups):
            for feature in reversed(group):
                group_codes, bins[feature] = np.divmod(group_codes, self.sizes[feature])
        return bundled(bins, self.sizes), keys, is_train, labels

    def _shape(self, features: Sequence[int]) -> list[int]:
        return [self.sizes[feature] for feature in features]
