"""Feature matrix storage as compressed Arrow batches, one batch per table row.

Spark writes, reads and counts a wide table value by value. With this format, Spark converts each value to Arrow
once, and subsequent training passes use vectorized column operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIALIZED_BATCH_SCHEMA = "is_plain boolean, n_fit bigint, n_early_stop bigint, label_sum double, digest bigint, batch binary"
HISTOGRAM_SCHEMA = "slot int, low float, high float, count bigint"

_LEADING_COLUMNS = ["key", "is_early_stop", "label"]
_BATCHES_PER_COUNT = 25


def serialize_batches(
    batches: Iterable[pa.RecordBatch], features: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Serialize and compress record batches into ``SERIALIZED_BATCH_SCHEMA`` rows.

    Each serialized batch contains ``key``, ``is_early_stop``, ``label`` and the ``features`` columns.
    Input rows must also have ``is_plain`` and ``digest``, with the features in a single ``numbers`` array.
    """
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for is_plain in batch["is_plain"].unique():
            group = batch.filter(pc.equal(batch["is_plain"], is_plain))
            matrix = (
                group["numbers"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(group), -1)
                .T.copy()
            )
            columns = [
                *group.select(_LEADING_COLUMNS).columns,
                *(pa.array(values, from_pandas=True) for values in matrix),
            ]
            wide_batch = pa.record_batch(columns, [*_LEADING_COLUMNS, *features])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, wide_batch.schema, options=options) as writer:
                writer.write_batch(wide_batch)
            row = {
                "is_plain": is_plain.as_py(),
                "n_fit": group["is_early_stop"].false_count,
                "n_early_stop": group["is_early_stop"].true_count,
                "label_sum": pc.sum(group["label"]).as_py(),
                "digest": int(np.bitwise_xor.reduce(group["digest"].to_numpy())),
                "batch": sink.getvalue().to_pybytes(),
            }
            yield pa.RecordBatch.from_pylist([row])


def deserialize_batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the record batches stored in ``SERIALIZED_BATCH_SCHEMA`` rows."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for row_batch in rows:
        for payload in row_batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_py(), options=options)


def compute_histograms(
    batches: Iterator[pa.RecordBatch], features: Sequence[str], bins_per_doubling: int
) -> Iterator[pa.RecordBatch]:
    """Compute a log-scale histogram of each feature's non-null values as ``HISTOGRAM_SCHEMA`` rows.

    Counts are partial aggregates, so a bin may be split across multiple rows.
    """
    while chunk := list(islice(batches, _BATCHES_PER_COUNT)):
        for feature_index, column in enumerate(
            pa.Table.from_batches(chunk).select(features).columns
        ):
            values, counts = np.unique(
                column.drop_null().to_numpy(), return_counts=True
            )
            if not len(values):
                continue
            with np.errstate(divide="ignore"):
                log_scaled = np.log2(np.abs(values), dtype=float) * bins_per_doubling
            # Count bin-edge values separately, because other log implementations may round them to either side.
            bin_keys = np.array(
                [np.sign(values), np.floor(log_scaled), np.ceil(log_scaled)]
            )
            starts = np.flatnonzero(
                np.append(True, (bin_keys[:, 1:] != bin_keys[:, :-1]).any(axis=0))
            )
            ends = np.append(starts[1:], len(values)) - 1
            columns = [
                np.full(len(starts), feature_index, np.int32),
                values[starts],
                values[ends],
                np.add.reduceat(counts, starts),
            ]
            yield pa.record_batch(columns, ["slot", "low", "high", "count"])


def impute_batches(
    batches: Iterable[pa.RecordBatch],
    fill_values: Mapping[str, float],
    label_mean: float,
) -> Iterator[pa.RecordBatch]:
    """Yield ``key``, ``role``, the mean-centered ``label`` and the features with nulls imputed from ``fill_values``."""
    for batch in batches:
        roles = pc.if_else(batch["is_early_stop"].fill_null(False), "early_stop", "fit")
        features = [
            batch[name].cast(pa.float64()).fill_null(value)
            for name, value in fill_values.items()
        ]
        columns = [
            batch["key"],
            roles,
            pc.subtract(batch["label"], label_mean),
            *features,
        ]
        yield pa.record_batch(columns, ["key", "role", "label", *fill_values])
