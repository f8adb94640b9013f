"""Histogram aggregation over a single partition of binned rows.

Many features are correlated, such as listing statistics, shop statistics or date parts. A *bundle* of such features
has few distinct bin combinations, so each row is dictionary-encoded as one 16-bit code. Rows are summed by code, and
each sum is then added to every bin in its combination. Bundles are derived from the data in each chunk; unrelated
features simply form smaller bundles and produce the same sums.

A *chunk* stores a batch of rows as ``bundles``, hashed ``keys``, ``is_train`` and ``residuals``. A *path* identifies
a tree node by its ``L`` and ``R`` branches from the root. A *histogram* has one complex number per bin of every
feature: the residual sum (real part) and the row count (imaginary part). ``n_bins`` is each feature's number of bins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Feature indices, the code of each row, and the histogram index for each (code, feature) pair.
FeatureBundle = tuple[list[int], np.ndarray, np.ndarray]
Chunk = tuple[list[FeatureBundle], np.ndarray, np.ndarray, np.ndarray]
# Maps each internal node's path to its feature index and the last bin (0-based) that goes left.
Splits = Mapping[str, tuple[int, int]]
# Each tree's splits and node values, keyed by path.
Trees = Sequence[tuple[Splits, Mapping[str, float]]]

# Keeps the sums for one bundle and node within the CPU cache.
_MAX_COMBINATIONS = 8192
# Cost of a new bundle, which adds a code to every row, measured in lookup table entries per row.
_BINS_PER_CODE = 0.25
_LEAVES_PER_WORD = 64
# Multiples of this sum exactly, so partitioning cannot affect tie-breaking between equally good splits.
_RESOLUTION = 2.0**-20
# Above this many cells per row, zeroing and scanning a dense array costs more than tracking the non-empty cells.
_MAX_CELLS_PER_ROW = 8


def bundled(bins: np.ndarray, n_bins: Sequence[int]) -> list[FeatureBundle]:
    """Bundle ``bins``, shaped (features, rows), by greedily adding each feature to the bundle it enlarges least."""
    n_rows = bins.shape[1]
    offsets = np.cumsum([0, *n_bins])
    encodings: dict[tuple[int, ...], tuple[np.ndarray, int]] = {}

    def evaluate_merge(features: tuple[int, ...], feature: int) -> tuple:
        codes, n_before = encodings.get(features, (np.zeros(n_rows, np.intp), 1))
        pair_codes = codes * n_bins[feature] + bins[feature]
        is_present = np.zeros(n_before * n_bins[feature], bool)
        is_present[pair_codes] = True
        n_after = np.count_nonzero(is_present)
        cost = n_after + (
            len(features) * (n_after - n_before)
            if features
            else _BINS_PER_CODE * n_rows
        )
        return (
            np.inf if features and n_after > _MAX_COMBINATIONS else cost,
            features,
            pair_codes,
            is_present,
        )

    for feature in range(len(n_bins)):
        _, features, pair_codes, is_present = min(
            (evaluate_merge(features, feature) for features in [*encodings, ()]),
            key=lambda candidate: candidate[0],
        )
        distinct_pairs = np.flatnonzero(is_present)
        pair_to_code = np.empty(len(is_present), np.intp)
        pair_to_code[distinct_pairs] = np.arange(len(distinct_pairs))
        encodings.pop(features, None)
        encodings[(*features, feature)] = pair_to_code[pair_codes], len(distinct_pairs)

    bundles = []
    for (*features,), (codes, n_codes) in encodings.items():
        representative_rows = np.empty(n_codes, np.intp)
        representative_rows[codes] = np.arange(n_rows)
        bin_lookup = bins[np.ix_(features, representative_rows)].T + offsets[features]
        bundles.append(
            (
                features,
                np.uint16(codes),
                bin_lookup.astype(np.min_scalar_type(offsets[-1]), order="F"),
            )
        )
    return bundles


def build_histograms(
    chunks: Iterable[Chunk],
    n_bins: Sequence[int],
    splits: Splits,
    paths: Sequence[str],
    draw: int,
    fraction: float,
    power: int = 0,
) -> tuple[np.ndarray, float]:
    """Build a histogram per leaf in ``paths``, sampling ``fraction`` of training rows with odd multiplier ``draw``.

    Also return the sum of ``abs(residual) ** power`` over the early-stopping rows, or 0 if ``power`` is 0.
    """
    histograms = np.zeros((len(paths), sum(n_bins)), complex)
    loss = 0.0
    path_groups = _build_path_bitmasks(n_bins, splits, paths)
    for bundles, keys, is_train, residuals in chunks:
        is_sampled = is_train & (
            keys * np.uint32(draw) <= np.uint32(fraction * (2**32 - 1))
        )
        for path_slice, split_features, bin_masks in path_groups:
            if split_features:
                histograms[path_slice] += _build_leaf_histograms(
                    bundles,
                    residuals,
                    is_sampled,
                    split_features,
                    bin_masks,
                    len(paths[path_slice]),
                )
            else:
                histograms[path_slice] += _build_root_histogram(
                    bundles, residuals, is_sampled, len(bin_masks)
                )
        if power:
            loss += float(np.sum(np.abs(residuals[~is_train]) ** power))
    return histograms, loss


def update_residuals(
    chunks: Iterable[Chunk], n_bins: Sequence[int], trees: Trees
) -> Iterable[Chunk]:
    """Yield ``chunks`` with the predictions of ``trees`` subtracted from their residuals."""
    updates = []
    for splits, node_values in trees:
        leaves = [path for path in sorted(node_values) if path not in splits]
        for path_slice, split_features, bin_masks in _build_path_bitmasks(
            n_bins, splits, leaves
        ):
            updates.append(
                (
                    split_features,
                    bin_masks,
                    np.array(
                        [0.0, *(node_values[path] for path in leaves[path_slice])]
                    ),
                )
            )
    for bundles, *other_fields, residuals in chunks:
        for split_features, bin_masks, node_values in updates:
            residuals = residuals - _take_unchecked(
                node_values,
                _bit_positions(_compute_leaf_masks(bundles, split_features, bin_masks)),
            )
        yield bundles, *other_fields, residuals


def _build_path_bitmasks(
    n_bins: Sequence[int], splits: Splits, paths: Sequence[str]
) -> list[tuple[slice, set[int], np.ndarray]]:
    """Return the slice, split features and per-bin bitmask of reachable paths for each group of ``paths``."""
    path_groups, offsets = [], np.cumsum([0, *n_bins])
    for start in range(0, len(paths), _LEAVES_PER_WORD):
        path_slice = slice(start, start + _LEAVES_PER_WORD)
        split_features = set()
        full_mask = 2 ** len(paths[path_slice]) - 1
        bin_masks = np.full(offsets[-1], full_mask, np.min_scalar_type(full_mask))
        for bit, path in enumerate(paths[path_slice]):
            for depth, branch in enumerate(path):
                feature, last_left = splits[path[:depth]]
                boundary = min(offsets[feature] + last_left + 1, offsets[feature + 1])
                excluded_bins = (
                    slice(boundary, offsets[feature + 1])
                    if branch == "L"
                    else slice(offsets[feature], boundary)
                )
                bin_masks[excluded_bins] &= full_mask - 2**bit
                split_features.add(feature)
        path_groups.append((path_slice, split_features, bin_masks))
    return path_groups


def _compute_leaf_masks(
    bundles: Sequence[FeatureBundle], split_features: set[int], bin_masks: np.ndarray
) -> np.ndarray:
    """Return a one-hot bitmask of the leaf that each row reaches, or 0 if it matches none of the paths."""
    leaf_masks = np.full(len(bundles[0][1]), np.bitwise_or.reduce(bin_masks))
    for features, codes, bin_lookup in bundles:
        if columns := [
            column
            for column, feature in enumerate(features)
            if feature in split_features
        ]:
            leaf_masks &= _take_unchecked(
                np.bitwise_and.reduce(
                    _take_unchecked(bin_masks, bin_lookup.T[columns])
                ),
                codes,
            )
    return leaf_masks


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values`` at ``indices``, which must be in range. Bounds checks would cost more than the lookup."""
    return values.take(indices, mode="wrap")


def _bit_positions(masks: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each mask's single set bit, or 0 if no bit is set."""
    return np.frexp(np.float32(masks))[1]


def _build_root_histogram(
    bundles: Sequence[FeatureBundle],
    residuals: np.ndarray,
    is_sampled: np.ndarray,
    total_bins: int,
) -> np.ndarray:
    """Build the histogram of all sampled rows. Most rows are sampled, so the rest are zeroed rather than filtered."""
    sum_counts = _pack_sum_count(residuals) * is_sampled
    totals = np.zeros(total_bins, sum_counts.dtype)
    for _, codes, bin_lookup in bundles:
        code_totals = np.zeros(len(bin_lookup), sum_counts.dtype)
        np.add.at(code_totals, codes, sum_counts)
        for bin_indices in bin_lookup.T:
            np.add.at(totals, bin_indices, code_totals)
    return _unpack_histogram(totals, len(sum_counts))


def _build_leaf_histograms(
    bundles: Sequence[FeatureBundle],
    residuals: np.ndarray,
    is_sampled: np.ndarray,
    split_features: set[int],
    bin_masks: np.ndarray,
    n_leaves: int,
) -> np.ndarray:
    """Sum the sampled rows by leaf and code, then add each sum to that code's bins in the leaf's histogram."""
    leaf_masks = _compute_leaf_masks(bundles, split_features, bin_masks)
    row_indices = np.flatnonzero(is_sampled & (leaf_masks > 0))
    sum_counts = _pack_sum_count(_take_unchecked(residuals, row_indices))
    leaf_indices = np.intp(_bit_positions(_take_unchecked(leaf_masks, row_indices))) - 1
    totals = np.zeros(n_leaves * len(bin_masks), sum_counts.dtype)
    leaf_bits = (n_leaves - 1).bit_length()
    for _, codes, bin_lookup in bundles:
        cells = _take_unchecked(codes, row_indices).astype(np.intp)
        cells <<= leaf_bits
        cells += leaf_indices
        cells, cell_totals = _sum_by_cell(
            cells, len(bin_lookup) << leaf_bits, sum_counts
        )
        for bin_indices in bin_lookup.T.take(cells >> leaf_bits, axis=1) + (
            cells & 2**leaf_bits - 1
        ) * len(bin_masks):
            np.add.at(totals, bin_indices, cell_totals)
    return _unpack_histogram(totals, len(sum_counts)).reshape(n_leaves, -1)


def _sum_by_cell(
    cells: np.ndarray, n_cells: int, sum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``cells`` and the total of ``sum_counts`` for each."""
    if is_sparse := n_cells > _MAX_CELLS_PER_ROW * len(cells):
        # Most cells are empty, so accumulate each cell's sum at the index of one of its rows.
        representative_rows = np.empty(n_cells, np.int32)
        representative_rows[cells] = np.arange(len(cells), dtype=np.int32)
    totals = np.zeros(len(cells) if is_sparse else n_cells, sum_counts.dtype)
    np.add.at(
        totals,
        _take_unchecked(representative_rows, cells) if is_sparse else cells,
        sum_counts,
    )
    nonzero_indices = np.flatnonzero(totals != 0)
    return (
        _take_unchecked(cells, nonzero_indices) if is_sparse else nonzero_indices
    ), _take_unchecked(totals, nonzero_indices)


def _pack_sum_count(residuals: np.ndarray) -> np.ndarray:
    """Pack each residual (high bits) and a count of 1 (low bits) into an integer, so one addition updates both.

    If the sums could overflow, fall back to complex numbers, which take twice as long.
    """
    quantized = np.rint(residuals * (1 / _RESOLUTION))
    count_bits = len(residuals).bit_length()
    if max(quantized.max(initial=0), -quantized.min(initial=0)) < 2.0 ** (
        62 - 2 * count_bits
    ):
        return (quantized.astype(np.int64) << count_bits) + 1
    return quantized * _RESOLUTION + 1j


def _unpack_histogram(totals: np.ndarray, n_rows: int) -> np.ndarray:
    """Decode summed ``_pack_sum_count`` values for ``n_rows`` rows into a complex histogram."""
    if np.iscomplexobj(totals):
        return totals
    histogram = np.empty(len(totals), complex)
    count_bits = n_rows.bit_length()
    histogram.real, histogram.imag = (
        totals >> count_bits
    ) * _RESOLUTION, totals & 2**count_bits - 1
    return histogram
