"""Tests for tier training, early stopping, persistence and feature importance on synthetic data."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from pricemend.models import boosting, reliance
from pricemend.models.binning import Binning
from pricemend.models.boosting import TrainingRows, best_round
from pricemend.models.settings import TierSettings
from pricemend.models.tier import Tier
from pricemend.schema import MissingColumnsError
from pricemend.sources.workspace import get_shared_folder
from tests.helpers import simulate_crash, values

N_ROWS = 600
FEATURES = ["model_price_median", "has_promotion", "hour", "month", "shop_rating"]
SETTINGS = TierSettings(
    tree_budget=12,
    max_depth=4,
    learning_rate=0.5,
    min_leaf_rows=5,
    patience=20,
    feature_fraction=1,
)


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a noisy feature matrix where a promotion lowers log price by 0.3 and a null rating raises it by 0.2."""
    return spark.range(N_ROWS).selectExpr(
        "id AS row_id",
        "id % 5 = 0 AS is_early_stop",
        "exp(5 + id % 9) AS model_price_median",
        "id % 2 AS has_promotion",
        "pmod(hash(id), 24) AS hour",
        "3 AS month",
        "if(id % 7 < 3, NULL, 4.5D) AS shop_rating",
        "log1p(model_price_median) - 0.3 * has_promotion + if(shop_rating IS NULL, 0.2, 0)"
        " + pmod(hash(id, 1), 100) / 1e4 AS log_price",
    )


@pytest.fixture(scope="module")
def rows(matrix):
    return TrainingRows.assemble(matrix, FEATURES)


@pytest.fixture(scope="module")
def tier(rows, tmp_path_factory):
    return Tier.fit(rows, SETTINGS, str(tmp_path_factory.mktemp("tier")))


def early_stop_error(tier, matrix):
    return (
        tier.score(matrix.filter("is_early_stop"), "score")
        .selectExpr("avg(abs(score - log_price))")
        .first()[0]
    )


@pytest.mark.parametrize(
    ("errors", "n_due", "best"),
    [
        ([], 3, None),
        ([5, 4, 3], 2, 3),
        ([5, 3, 4, 4], 0, 2),
        ([3, 3, 3], 0, 1),
        ([5, 3, 4, 2, 9], 1, 4),
    ],
)
def test_next_block_size_is_limited_by_patience(errors, n_due, best):
    assert (
        boosting.next_block_size(errors, len(errors), replace(SETTINGS, patience=2))
        == n_due
    )
    assert not errors or best_round(errors) == best


@pytest.mark.parametrize(
    ("n_falling", "n_level", "budget"),
    [
        (0, 0, 12),
        (11, 0, 12),
        (2, 10, 12),
        (3, 9, 22),
        (12, 10, 22),
        (13, 9, 32),
        (32, 0, 35),
        (35, 0, 35),
    ],
)
def test_tree_budget_is_extended_only_if_exhausted_while_error_is_decreasing(
    n_falling, n_level, budget
):
    curve = [0.98**n for n in range(n_falling)] + [
        0.995 * 0.98 ** (n_falling - 1)
    ] * n_level
    assert (
        boosting.current_tree_budget(curve, replace(SETTINGS, renew_up_to=35)) == budget
    )
    assert boosting.current_tree_budget(curve, SETTINGS) == SETTINGS.tree_budget


def test_tier_learns_target_function_including_null_features(tier, matrix):
    validation_df = tier.score(matrix.filter("is_early_stop"), "score")
    assert max(values(validation_df, F.abs(col("score") - col("log_price")))) < 0.05


def test_fit_is_independent_of_row_order_and_partitioning(tier, matrix, tmp_path):
    refitted = Tier.fit(
        TrainingRows.assemble(matrix.repartition(5), FEATURES), SETTINGS, str(tmp_path)
    )
    assert refitted.curve == pytest.approx(tier.curve, rel=1e-12)
    assert values(refitted.score(matrix, "score"), "score") == values(
        tier.score(matrix, "score"), "score"
    )


def test_overfitting_triggers_early_stopping_after_first_block(
    spark, rows, matrix, tmp_path
):
    settings = replace(
        SETTINGS,
        tree_budget=500,
        learning_rate=0.9,
        min_leaf_rows=1,
        patience=4,
        block_trees=4,
    )
    fitted = Tier.fit(rows, settings, str(tmp_path))
    loaded = Tier.load(spark, str(tmp_path))
    assert (loaded.features, loaded.settings, loaded.curve) == (
        tuple(FEATURES),
        settings,
        fitted.curve,
    )
    assert (
        settings.block_trees
        < loaded.trees.getNumTrees
        == best_round(loaded.curve)
        == len(loaded.curve) - 4
    )
    assert values(loaded.score(matrix, "s"), "s") == values(
        fitted.score(matrix, "s"), "s"
    )
    assert early_stop_error(loaded, matrix) == pytest.approx(
        min(loaded.curve), abs=1e-9
    )


def test_learning_rate_shrinks_residual_in_every_round_across_blocks(spark, tmp_path):
    two_prices_df = spark.range(400).selectExpr(
        "id AS row_id", "id < 80 AS is_early_stop", "id % 2 AS x", "2D * x AS y"
    )
    settings = replace(
        SETTINGS, tree_budget=7, max_depth=2, learning_rate=0.1, block_trees=3
    )
    fitted = Tier.fit(
        TrainingRows.assemble(two_prices_df, ["x"], "y"), settings, str(tmp_path)
    )
    assert fitted.curve == pytest.approx([0.9**n for n in range(1, 8)], rel=1e-6)


def test_fit_resumes_from_last_block_and_matches_uninterrupted_fit(
    rows, matrix, tmp_path, monkeypatch
):
    settings = replace(SETTINGS, max_depth=2, learning_rate=0.2, block_trees=4)
    fit_block, block_starts = boosting._fit_block, []
    baseline = Tier.fit(rows, settings, f"{tmp_path}/whole")
    assert (
        len(baseline.curve) == 12
        and baseline.curve[11] < baseline.curve[7] < baseline.curve[3]
    )

    def crash_once(rows, binning, block_settings, n_done, n_trees):
        block_starts.append(n_done)
        return (simulate_crash if block_starts == [0, 4, 8] else fit_block)(
            rows, binning, block_settings, n_done, n_trees
        )

    monkeypatch.setattr(boosting, "_fit_block", crash_once)
    with pytest.raises(ConnectionError):
        Tier.fit(rows, settings, f"{tmp_path}/stopped")
    resumed = Tier.fit(rows, settings, f"{tmp_path}/stopped")
    assert block_starts == [0, 4, 8, 8] and resumed.curve == pytest.approx(
        baseline.curve, rel=1e-12
    )
    assert values(resumed.score(matrix, "s"), "s") == values(
        baseline.score(matrix, "s"), "s"
    )
    assert early_stop_error(resumed, matrix) == pytest.approx(
        min(baseline.curve), abs=1e-9
    )


def test_fit_cleans_up_rdd_checkpoints(spark, rows, tmp_path):
    checkpoints_before = set(Path(get_shared_folder(spark)).glob("*/rdd-*"))
    Tier.fit(
        rows,
        replace(SETTINGS, tree_budget=7, max_depth=1, block_trees=6),
        str(tmp_path),
    )
    assert set(Path(get_shared_folder(spark)).glob("*/rdd-*")) == checkpoints_before


def test_fit_uses_full_tree_budget_without_validation_rows(matrix, tmp_path):
    rows = TrainingRows.assemble(
        matrix.withColumn("is_early_stop", lit(False)), FEATURES
    )
    fitted = Tier.fit(rows, replace(SETTINGS, tree_budget=3), str(tmp_path))
    assert (fitted.trees.getNumTrees, fitted.curve) == (3, ())


def test_bins_separate_rare_values_and_zero_and_match_upper_bounds(spark):
    features_df = spark.range(1001).selectExpr(
        "id", "float(id > 0) AS flag", "float(id) AS size", "float(NULL) AS nothing"
    )
    binning = Binning.fit(features_df, {"flag": 16, "size": 4, "nothing": 4})
    assert binning.medians == {"flag": 1, "size": 500, "nothing": 0}
    assert binning.edges["size"] == pytest.approx([0, 250, 500, 500, 500, 750], abs=1)
    boundary_df = features_df.fillna(0).withColumn("size", col("size") + 0.5)
    flag_bins, size_bins, _ = np.array(values(binning.apply(boundary_df), "bins")).T
    assert flag_bins[0] < flag_bins[1] and list(size_bins) == list(
        np.searchsorted(binning.ceilings()[1], np.arange(1001) + 0.5)
    )


def test_score_is_finite_when_all_features_are_null(tier, matrix):
    all_null_df = matrix.limit(1).withColumns(
        {name: lit(None).cast("double") for name in FEATURES}
    )
    assert math.isfinite(tier.score(all_null_df, "score").first().score)


def test_score_raises_on_missing_feature_column(tier, matrix):
    with pytest.raises(MissingColumnsError, match="has_promotion"):
        tier.score(matrix.drop("has_promotion"), "score")


def test_assemble_raises_when_all_labels_are_null(matrix):
    with pytest.raises(ValueError, match="no row with a usable price"):
        TrainingRows.assemble(
            matrix.withColumn("log_price", lit(None).cast("double")), FEATURES
        )


def test_permutation_importance_matches_row_by_row_scoring(tier, matrix, monkeypatch):
    monkeypatch.setattr(reliance, "RING_ROWS", 25)
    sample_df = matrix.filter("row_id < 70").withColumn(
        "log_price", expr("if(row_id < 60, log_price, NULL)")
    )
    row_hash = xxhash64(lit(7), "row_id")
    sorted_rows = sorted(
        sample_df.dropna(subset="log_price")
        .select(row_hash, tier.inputs(sample_df), "log_price")
        .collect()
    )
    buckets = [
        [row for row in sorted_rows if row[0] % 3 == bucket_id]
        for bucket_id in range(3)
    ]
    pairs = [
        pair for bucket in buckets for pair in zip(bucket, bucket[1:] + bucket[:1])
    ]

    def compute_permuted_mae(feature_idx):
        permuted_inputs = [
            np.where(np.arange(len(FEATURES)) == feature_idx, donor[1], row[1])
            for row, donor in pairs
        ]
        scores = [
            tier.mean_label + tier.trees.predict(Vectors.dense(inputs))
            for inputs in permuted_inputs
        ]
        return np.mean(
            [abs(score - row.log_price) for score, (row, _) in zip(scores, pairs)]
        )

    actual = reliance.permutation_importance(
        {"global": tier}, sample_df.repartition(5), seed=7
    ).collect()
    expected = {
        name: compute_permuted_mae(feature_idx)
        for feature_idx, name in enumerate(FEATURES)
    }
    assert {row.feature: row.shuffled_log_mae for row in actual} == pytest.approx(
        expected
    )
    assert [row.log_mae for row in actual] == pytest.approx(
        [compute_permuted_mae(-1)] * len(FEATURES)
    )
    ranked = {
        row.feature: row.error_increase
        for row in sorted(actual, key=lambda row: row.reliance_rank)
    }
    assert (
        list(ranked)[:3] == ["model_price_median", "has_promotion", "shop_rating"]
        and ranked["month"] == 0
    )


def test_permutation_importance_is_zero_for_single_row_and_empty_for_empty_input(
    tier, matrix
):
    assert (
        values(
            reliance.permutation_importance({"global": tier}, matrix.limit(1)),
            "error_increase",
        )
        == [0] * 5
    )
    assert reliance.permutation_importance({"global": tier}, matrix.limit(0)).isEmpty()
