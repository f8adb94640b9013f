"""Test the quality classifier's text statistics, model fitting and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from pricemend.llm import queries
from pricemend.llm.quality import (
    FourierFeatures,
    KernelSettings,
    fit_quality_model,
    filter_by_quality_score,
    text_statistics,
)
from pricemend.llm.text_statistics import STATISTICS, compute_statistics
from pricemend.sources.workspace import create_local_df
from tests.helpers import values
from tests.llm.corpora import COLUMNS, make_documents, edge_case_rows, read_table_rows

EXAMPLE_SCHEMA = "statistics array<float>, label int"


def test_statistics_for_short_null_and_empty_texts():
    null_stats, text_stats, empty_stats = compute_statistics(
        pa.array([None, "Go go go go go #1", ""])
    )
    actual = dict(zip(STATISTICS, text_stats))
    assert np.expm1([actual["log_words"], actual["log_word_length"]]) == pytest.approx(
        [6, 2]
    )
    expected_ratios = {
        "capitals": 1 / 18,
        "symbols": 1 / 18,
        "repeated_words": 3 / 6,
        "commonest_triple": 1 / 4,
    }
    assert {name: actual[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )
    assert not null_stats.any() and not empty_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 4))
    feature_map = FourierFeatures.draw(
        np.zeros(4), np.ones(4), KernelSettings(n_features=20_000, bandwidth=2)
    )
    features = feature_map(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.04)


def test_distributed_fit_matches_ridge_solution_and_learns_noisy_circular_boundary(
    spark,
):
    rng = np.random.default_rng(2)
    points = np.zeros((3000, len(STATISTICS)), np.float32)
    points[:, :2] = rng.normal(size=(3000, 2))
    is_inside = np.hypot(points[:, 0], points[:, 1]) < 1.2
    labels = (rng.random(3000) < np.where(is_inside, 0.9, 0.1)).astype(int)
    train_df = create_local_df(
        spark, zip(points.tolist(), labels.tolist()), EXAMPLE_SCHEMA
    )
    model = fit_quality_model(
        train_df.repartition(5), KernelSettings(n_features=64, bandwidth=1)
    )

    design = model.features(points)
    np.testing.assert_allclose(
        design.T @ (labels - design @ model.weights), 0.1 * model.weights, atol=1e-4
    )
    assert (np.diff(model.probabilities) >= 0).all()
    scores = np.array(
        [
            score
            for (score,) in train_df.select(model.score(col("statistics"))).collect()
        ]
    )
    assert [
        np.median(scores[is_inside]),
        np.median(scores[~is_inside]),
    ] == pytest.approx([0.9, 0.1], abs=0.05)


def test_scores_match_leave_one_out_refit_with_min_max_isotonic_regression(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(80, len(STATISTICS))).astype(np.float32)
    labels = (points[:, 0] + rng.normal(size=80) > 0).astype(int)
    train_df = create_local_df(
        spark, zip(points.tolist(), labels.tolist()), EXAMPLE_SCHEMA
    )
    model = fit_quality_model(train_df, KernelSettings(n_features=16))
    design = model.features(points)

    def fit_ridge(rows):
        return np.linalg.solve(
            design[rows].T @ design[rows] + 0.1 * np.eye(17),
            design[rows].T @ labels[rows],
        )

    def positive_rate(low, high):
        return labels[(loo_scores >= low) & (loo_scores <= high)].mean()

    loo_scores = np.round(
        [design[n] @ fit_ridge(np.arange(80) != n) for n in range(80)], 3
    )
    knots = np.unique(loo_scores)
    curve = [
        max(
            min(positive_rate(a, b) for b in knots[knots >= knot])
            for a in knots[knots <= knot]
        )
        for knot in knots
    ]
    scores = [
        score for (score,) in train_df.select(model.score(col("statistics"))).collect()
    ]
    np.testing.assert_allclose(
        scores, np.interp(design @ fit_ridge(slice(None)), knots, curve), atol=1e-4
    )


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    held_out_rows = [
        row
        for row in read_table_rows(data_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    assert len(scores) == len(read_table_rows(data_dir, "documents"))
    assert (
        np.mean(
            [scores[row["doc_id"]].predicted == row["quality"] for row in held_out_rows]
        )
        >= 0.97
    )

    flipped_label = when(queries.is_held_out(4), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = queries.read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rerun_scores = dict(
        values(queries.quality_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scores.items()}, abs=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "n_kept"), [([], 11), ([None, 7], 11), ([1], 11), ([0, 0], 0)]
)
def test_model_with_at_most_one_class_scores_edge_case_rows(spark, labels, n_kept):
    model = fit_quality_model(
        create_local_df(
            spark,
            [([0.5] * len(STATISTICS), label) for label in labels],
            EXAMPLE_SCHEMA,
        )
    )
    filtered_df = filter_by_quality_score(
        make_documents(spark, edge_case_rows()), model
    )
    assert (filtered_df.count(), filtered_df.columns) == (n_kept, COLUMNS)
    assert (
        make_documents(spark, [])
        .select(model.score(text_statistics(col("text"))))
        .isEmpty()
    )
