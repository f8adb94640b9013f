"""Tests for bundled feature histograms against a naive per-row, per-feature computation."""

import tracemalloc
from itertools import product

import numpy as np
import pytest

from pricemend.models.histograms import bundled, update_residuals, build_histograms

BIN_COUNTS = [258, 258, 1, *[11] * 20]


def make_binned_rows(n_rows, n_listings):
    """Generate random binned features, where all but the last two are constant per listing."""
    rng = np.random.default_rng(1)
    bins = rng.integers(BIN_COUNTS, size=(n_listings, len(BIN_COUNTS)))[
        rng.integers(n_listings, size=n_rows)
    ]
    bins[:, -2:] = rng.integers(11, size=(n_rows, 2))
    return np.uint16(bins.T)


def test_listing_features_share_one_bundle():
    bundles = bundled(make_binned_rows(20_000, 300), BIN_COUNTS)
    assert [feature_indices for feature_indices, _, _ in bundles] == [
        list(range(21)),
        [21, 22],
    ]


@pytest.mark.parametrize("depth", [0, 2, 8])
@pytest.mark.parametrize(
    ("n_rows", "n_listings"), [(1, 1), (3000, 40), (3000, 100_000)]
)
def test_histograms_and_residuals_match_per_row_tree_traversal(
    n_rows, n_listings, depth
):
    bins = make_binned_rows(n_rows, n_listings)
    rng = np.random.default_rng(2)
    paths = [
        "".join(branches)
        for length in range(depth + 1)
        for branches in product("LR", repeat=length)
    ]
    split_features = {
        path: int(rng.integers(len(BIN_COUNTS))) for path in paths if len(path) < depth
    }
    splits = {
        path: (feature_index, int(rng.integers(BIN_COUNTS[feature_index])))
        for path, feature_index in split_features.items()
    }
    row_paths = [""] * n_rows
    for _ in range(depth):
        row_paths = [
            path + "LR"[int(bins[split_features[path], row] > splits[path][1])]
            for row, path in enumerate(row_paths)
        ]
    keys = rng.integers(2**32, size=n_rows, dtype=np.uint32)
    residuals = rng.integers(-999, 999, n_rows) / 64
    is_train = np.arange(n_rows) % 5 < 4
    chunk = (bundled(bins, BIN_COUNTS), keys, is_train, residuals)

    requested_paths = [
        path for i, path in enumerate(paths[len(splits) :]) if i % 3 != 1
    ]
    expected = np.zeros((len(requested_paths), sum(BIN_COUNTS)), complex)
    for row, path in enumerate(row_paths):
        if (
            path in requested_paths
            and is_train[row]
            and int(keys[row]) * 77 % 2**32 < 0.8 * 2**32
        ):
            expected[
                requested_paths.index(path),
                np.cumsum([0, *BIN_COUNTS[:-1]]) + bins[:, row],
            ] += (
                residuals[row] + 1j
            )
    actual, error = build_histograms(
        [chunk, chunk],
        BIN_COUNTS,
        splits,
        requested_paths,
        draw=77,
        fraction=0.8,
        power=1,
    )
    assert (
        np.array_equal(actual, 2 * expected)
        and error == 2 * np.abs(residuals[~is_train]).sum()
    )

    node_values = {path: rng.random() for path in paths}
    ((*_, updated_residuals),) = update_residuals(
        [chunk], BIN_COUNTS, [(splits, node_values)]
    )
    assert np.array_equal(
        updated_residuals, residuals - [node_values[path] for path in row_paths]
    )


@pytest.mark.parametrize("residual", [0.0, -1023.5, 1023.5, -1024.0, 2.0**30])
@pytest.mark.parametrize(("splits", "path"), [({}, ""), ({"": (0, 0)}, "L")])
def test_sums_do_not_overflow_when_all_rows_share_one_bin(residual, splits, path):
    n_rows, bin_counts = 2**16 - 1, [2, 2]
    bundles = bundled(np.zeros((2, n_rows), np.uint16), bin_counts)
    chunk = (
        bundles,
        np.zeros(n_rows, np.uint32),
        np.ones(n_rows, bool),
        np.full(n_rows, residual),
    )
    (histogram,), _ = build_histograms(
        [chunk], bin_counts, splits, [path], draw=1, fraction=1.0
    )
    assert histogram.tolist() == [n_rows * (residual + 1j), 0] * 2


def test_root_histogram_has_bounded_peak_memory_per_row():
    n_rows = 50_000
    keys = np.random.default_rng(4).integers(2**32, size=n_rows, dtype=np.uint32)
    chunk = (
        bundled(make_binned_rows(n_rows, 5000), BIN_COUNTS),
        keys,
        np.ones(n_rows, bool),
        np.ones(n_rows),
    )
    tracemalloc.start()
    try:
        build_histograms([chunk], BIN_COUNTS, {}, [""], draw=77, fraction=0.8)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 * n_rows
