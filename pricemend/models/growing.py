"""Grow boosted trees on large datasets from histograms that Spark aggregates level by level.

As in MLlib's regressor, each node uses the split that most reduces the squared error, with features sampled per
node and rows sampled per round. Unlike in MLlib, rows stay packed (see ``histograms``) and only the smaller sibling's
histogram is computed; the other is derived by subtracting it from the parent's. Sampling depends on the seed,
the round and each row's key, and is independent of the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pricemend.models.binning import Binning
from pricemend.models.histograms import Splits, build_histograms
from pricemend.models.packing import FeaturePacking
from pricemend.models.parking import load_spilled, load_chunks, update_cached_residuals
from pricemend.models.settings import TierSettings
from pricemend.sources.workspace import (
    create_local_df,
    remove_checkpoint,
    get_shared_folder,
)

_MIN_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 2_000_000
_ROUNDS_PER_CHECKPOINT = 25
# Maximum number of partial histograms merged by a single task or by the driver.
_MAX_FAN_IN = 100
_LOSS_POWERS = {"absolute": 1, "squared": 2}


class Node(NamedTuple):
    """A tree node with its leaf value, its sampled row count, and its split if ``slot`` is a valid feature index."""

    step: float
    n_rows: int
    slot: int = -1
    last_left: int = -1
    gain: float = -1.0


# Nodes keyed by path.
Tree = dict[str, Node]


class TreeGrower:
    """Grows trees sequentially on the residuals of ``rows``, which stay cached until ``close`` is called.

    ``rows`` holds the chunks from ``FeaturePacking.stored`` and is not read until a tree is requested.
    """

    def __init__(
        self, rows: DataFrame, n_rows: int, binning: Binning, settings: TierSettings
    ) -> None:
        self.rows = rows
        self.n_rows = n_rows
        self.settings = settings
        self.packing = FeaturePacking(binning.edges.values())
        self.n_done = 0
        self._unapplied: list[Tree] = []
        self._cached: list[RDD] = []
        self._checkpoints: list[RDD] = []

    def skip(self, trees: Sequence[Tree]) -> None:
        """Record already fitted ``trees`` as the next rounds."""
        self._unapplied += trees
        self.n_done += len(trees)

    def grow(self, n_trees: int) -> tuple[list[Tree], list[float]]:
        """Grow ``n_trees`` trees and return them with the total early-stopping loss after each.

        The first tree also absorbs the mean residual, without shrinkage.
        """
        trees, losses = [], []
        root, _ = self._renew()
        for _ in range(n_trees):
            trees.append(
                self._tree(
                    root,
                    (
                        0.0
                        if trees
                        else _mean_residual(root[: self.packing.sizes[0]].sum())
                    ),
                )
            )
            self.skip(trees[-1:])
            root, loss = self._renew()
            losses.append(loss)
        return trees, losses

    def close(self) -> None:
        """Unpersist the cached RDDs and remove their checkpoints."""
        self._release(0)

    def _release(self, n_to_keep: int) -> None:
        while len(self._cached) > n_to_keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpoints) > n_to_keep:
            remove_checkpoint(self.rows.sparkSession, self._checkpoints.pop(0))

    def _renew(self) -> tuple[np.ndarray, float]:
        """Update the residuals and compute the next round's root histogram and the loss in a single pass."""
        if self._unapplied or not self._cached:
            n_bins = self.packing.sizes
            previous_rdd = self._cached[-1] if self._cached else self._chunks()
            trees = [
                (_get_splits(tree), {path: node.step for path, node in tree.items()})
                for tree in self._unapplied
            ]
            chunks = previous_rdd.mapPartitions(
                lambda partition: update_cached_residuals(partition, n_bins, trees)
            )
            # A serialized storage level would decompress the chunks again on every pass.
            chunks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            # Checkpoint periodically to truncate the lineage, which is sent with every task.
            if not self._cached or self.n_done % _ROUNDS_PER_CHECKPOINT == 0:
                get_shared_folder(self.rows.sparkSession)
                chunks.checkpoint()
                self._checkpoints.append(chunks)
            self._cached.append(chunks)
            self._unapplied = []
        (root,), loss = self._sums({}, [""], _LOSS_POWERS[self.settings.stopping_loss])
        self._release(1)
        return root, loss

    def _chunks(self) -> RDD:
        spark = self.rows.sparkSession
        costs = dict(self.rows.select("name", "cost").collect())
        n_cores = spark.sparkContext.defaultParallelism
        n_waves = math.ceil(self.n_rows / (n_cores * _MAX_ROWS_PER_TASK))
        n_tasks = min(n_waves * n_cores, math.ceil(self.n_rows / _MIN_ROWS_PER_TASK))
        # Small enough to broadcast: one row per chunk.
        assignments_df = broadcast(
            create_local_df(
                spark,
                _assign_chunks_to_tasks(costs, n_tasks).items(),
                "name string, task int",
            )
        )
        partitioned_df = (
            self.rows.join(assignments_df, "name")
            .repartitionById(n_tasks, "task")
            .select("fixed", "labels")
        )
        return partitioned_df.rdd.map(
            lambda chunk: (chunk.fixed, load_spilled(chunk.labels))
        )

    def _random(self, stream_id: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.settings.seed % 2**64, self.n_done, stream_id]
        )

    def _sums(
        self, splits: Splits, paths: Sequence[str], power: int = 0
    ) -> tuple[np.ndarray, float]:
        n_bins = self.packing.sizes
        chunks = self._cached[-1]
        fraction = self.settings.row_fraction
        hash_multiplier = int(self._random(0).integers(2**32)) | 1
        reduce_depth = max(
            1, math.ceil(math.log(chunks.getNumPartitions(), _MAX_FAN_IN))
        )
        histogram_args = n_bins, splits, paths, hash_multiplier, fraction, power
        partial_sums = chunks.mapPartitions(
            lambda partition: [
                build_histograms(load_chunks(partition), *histogram_args)
            ]
        )
        return partial_sums.treeReduce(
            lambda acc, x: (acc[0] + x[0], acc[1] + x[1]), reduce_depth
        )

    def _tree(self, root: np.ndarray, shift: float) -> Tree:
        settings = self.settings
        n_bins = self.packing.sizes
        rng = self._random(1)
        bin_to_feature = np.repeat(range(len(n_bins)), n_bins)
        offsets = np.cumsum([0, *n_bins[:-1]])
        n_sampled_features = math.ceil(settings.feature_fraction * len(n_bins))

        def make_leaf(sum_count: complex) -> Node:
            return Node(
                shift + settings.learning_rate * (_mean_residual(sum_count) - shift),
                int(sum_count.imag),
            )

        tree, paths, histograms = (
            {"": make_leaf(root[: n_bins[0]].sum())},
            [""],
            root[None],
        )
        for depth in range(1, settings.max_depth + 1):
            left = np.hstack(
                [
                    feature_hist.cumsum(axis=1)
                    for feature_hist in np.hsplit(histograms, offsets[1:])
                ]
            )
            right = left[:, -1:] - left
            is_sampled = (
                rng.random((len(paths), len(n_bins))).argsort() < n_sampled_features
            )
            gains = np.where(
                is_sampled[:, bin_to_feature],
                _compute_split_gains(left, right, settings.min_leaf_rows),
                0,
            )
            parents = np.flatnonzero(gains.max(axis=1) > 0)
            smaller_paths = []
            larger_paths = []
            for parent in parents:
                path = paths[parent]
                best_bin = gains[parent].argmax()
                # Bins that are empty at the root go to the same side as their nearest non-empty bin.
                last_left = (
                    best_bin
                    + (np.argmax(root.imag[best_bin + 1 :] > 0) + 1) // 2
                    - offsets[bin_to_feature[best_bin]]
                )
                split = {
                    "slot": int(bin_to_feature[best_bin]),
                    "last_left": int(last_left),
                    "gain": float(gains[parent, best_bin]),
                }
                children = {
                    f"{path}L": make_leaf(left[parent, best_bin]),
                    f"{path}R": make_leaf(right[parent, best_bin]),
                }
                tree |= {path: tree[path]._replace(**split), **children}
                smaller_child, larger_child = sorted(
                    children, key=lambda child: tree[child].n_rows
                )
                smaller_paths.append(smaller_child)
                larger_paths.append(larger_child)
            if not smaller_paths or depth == settings.max_depth:
                break
            smaller_hists, _ = self._sums(_get_splits(tree), smaller_paths)
            paths, histograms = smaller_paths + larger_paths, np.vstack(
                [smaller_hists, histograms[parents] - smaller_hists]
            )
        return tree


def _assign_chunks_to_tasks(costs: Mapping[str, int], n_tasks: int) -> dict[str, int]:
    """Assign chunks to tasks, balancing their cost because each tree level waits for its slowest task."""
    loads, assignments = np.zeros(n_tasks), {}
    for name in sorted(costs, key=costs.get, reverse=True):
        assignments[name] = int(loads.argmin())
        loads[assignments[name]] += costs[name]
    return assignments


def _get_splits(tree: Tree) -> Splits:
    return {
        path: (node.slot, node.last_left)
        for path, node in tree.items()
        if node.slot >= 0
    }


def _mean_residual(sum_count: complex) -> float:
    return float(sum_count.real / max(sum_count.imag, 1))


def _compute_split_gains(
    left: np.ndarray, right: np.ndarray, min_rows: int
) -> np.ndarray:
    """Return the variance reduction of each split, or 0 where either side has too few rows."""
    n_left = np.maximum(left.imag, 1)
    n_right = np.maximum(right.imag, 1)
    gains = (
        n_left
        * n_right
        * ((left.real / n_left - right.real / n_right) / (n_left + n_right)) ** 2
    )
    return np.where(np.minimum(left.imag, right.imag) >= max(min_rows, 1), gains, 0)
