"""Tests that vectorized counting, imputation and packing match the per-value implementation."""

import numpy as np
import pytest

from pricemend.models import boosting
from pricemend.models.binning import FIRST_BIN
from pricemend.models.boosting import StoredMatrix
from pricemend.models.packing import FeaturePacking
from pricemend.operators.features import BASE_FEATURES, FEATURES
from tests.helpers import simulate_crash, values


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a feature matrix with nulls, zeros, NaNs, both signs, and values at and near powers of two."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rng = np.random.default_rng(3)
    powers = 2.0 ** np.arange(-35, 35)
    candidate_values = [
        None,
        None,
        0.0,
        -0.0,
        np.nan,
        np.inf,
        *np.hstack([powers, -powers, powers * 1.0001]).tolist(),
    ]
    rows = [
        (
            row_id,
            row_id % 5 == 0,
            row_id / 8 if row_id % 50 else None,
            *rng.choice(candidate_values, len(FEATURES)),
        )
        for row_id in range(1200)
    ]
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return session.createDataFrame(
        rows,
        f"row_id bigint, is_early_stop boolean, log_price double, {feature_schema}",
    )


@pytest.fixture(scope="module")
def stored(matrix):
    return StoredMatrix.of(matrix, FEATURES)


def unpack_matrix(packed_matrix):
    packing = FeaturePacking(packed_matrix.binning.edges.values())
    offsets = np.cumsum([0, *packing.sizes])
    for batch in packed_matrix.rows.collect():
        ((bundles, keys, _, labels),) = packing.joined([batch])
        bins = np.empty((len(keys), len(packing.sizes)), int)
        for feature_indices, codes, bin_positions in bundles:
            bins[:, feature_indices] = (
                bin_positions[codes] - offsets[feature_indices] + FIRST_BIN
            )
        yield from zip(
            keys.tolist(), [batch.role] * len(keys), labels.tolist(), bins.tolist()
        )


def test_every_labelled_row_is_stored_and_summarized(matrix, stored):
    hour_expr = "if(abs(hour) < 1e30, float(hour), NULL) AS hour"
    labelled_df = matrix.dropna(subset="log_price").selectExpr(
        "xxhash64(row_id) AS key", "log_price AS label", hour_expr
    )
    assert values(stored.rows(), *labelled_df.columns) == values(
        labelled_df, *labelled_df.columns
    )
    summary_exprs = (
        "count_if(NOT is_early_stop)",
        "count_if(is_early_stop)",
        "round(avg(label), 6)",
        "bit_xor(xxhash64(*))",
    )
    expected = tuple(stored.rows().selectExpr(*summary_exprs).first())
    assert (
        stored.n_fit,
        stored.n_early_stop,
        stored.mean_label,
        stored.digest,
    ) == expected
    assert set(values(stored.batches, "is_plain")) == {False, True}


@pytest.mark.parametrize(
    "features",
    [FEATURES, BASE_FEATURES, ["hour", "price_vs_cat_ratio", "cat_avg_price"]],
)
def test_packed_binning_matches_per_value_binning(stored, features, monkeypatch):
    expected = stored.binned(features)
    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(boosting.Binning, "fit", simulate_crash)
    actual = stored.binned(features)
    assert actual.is_packed and actual.binning == expected.binning
    expected_rows = expected.rows.selectExpr(
        "shiftrightunsigned(key, 32)", "role", "label", "bins"
    ).collect()
    assert sorted(unpack_matrix(actual)) == sorted(map(tuple, expected_rows))
