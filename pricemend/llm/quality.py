"""A quality classifier: kernel ridge regression over text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, giving a linear
problem of fixed size. The normal equations are summed across partitions, so training uses all
labelled rows at any scale. Isotonic regression then maps ridge scores to the fraction of good
texts. It is fitted on exact leave-one-out scores, so no held-out calibration set is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
)

from pricemend.llm.batches import Batches, lists_to_matrix, matrix_to_lists
from pricemend.llm.frames import stage, sum_over_partitions
from pricemend.llm.text_statistics import STATISTICS, compute_statistics
from pricemend.sources.workspace import scratch_scope

THRESHOLD = 0.7

# Clip z-scores at this limit, so outliers are treated like the most extreme texts seen.
_MAX_DEVIATIONS = 6.0
_MIN_DEVIATION = 0.02
# Ridge scores are binned at this precision and clipped to these limits to bound the size of the isotonic fit.
_SCORE_DECIMALS = 3
_SCORE_LIMITS = (-1.0, 2.0)


@dataclass(frozen=True)
class KernelSettings:
    """Kernel ridge hyperparameters. ``bandwidth`` is measured in standard deviations of the statistics."""

    n_features: int = 512
    bandwidth: float = math.sqrt(len(STATISTICS))
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate the Gaussian kernel, plus a trailing intercept."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stddevs: np.ndarray, settings: KernelSettings
    ) -> FourierFeatures:
        """Sample a feature map for inputs with the given means and standard deviations."""
        rng = np.random.default_rng(settings.seed)
        frequencies = rng.normal(
            0, 1 / settings.bandwidth, (len(means), settings.n_features)
        )
        return cls(
            means, stddevs, frequencies, rng.uniform(0, 2 * np.pi, settings.n_features)
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.means) / self.deviations,
            -_MAX_DEVIATIONS,
            _MAX_DEVIATIONS,
        )
        cosines = np.cos((z_scores @ self.frequencies + self.phases).astype(np.float32))
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over the features, and the monotonic calibration curve from ridge score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability, from 0 to 1, that a text is good, given its ``text_statistics``."""

        @arrow_udf("double")
        def calibrated_score(rows: pa.Array) -> pa.Array:
            raw_scores = (
                self.features(lists_to_matrix(rows, len(STATISTICS))) @ self.weights
            )
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        return calibrated_score(statistics)


def text_statistics(text: Column) -> Column:
    """Compute the model's only input, an array of statistics over the whole text. Null is treated as empty."""

    @arrow_udf("array<float>")
    def statistics(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(compute_statistics(texts))

    return statistics(text.cast("string"))


def fit_quality_model(
    examples: DataFrame, settings: KernelSettings = KernelSettings()
) -> QualityModel:
    """Fit the model on rows with ``statistics`` (see ``text_statistics``) and a ``label`` (1 good, 0 bad).

    Rows with a null or invalid label are ignored, as are extra columns; rows are not deduplicated.
    With only one class, every text scores as that class. With no examples, every text scores as good.
    """
    with scratch_scope(examples.sparkSession):
        label = col("label").cast("double")
        examples = stage(
            examples.filter(label.isin(0, 1)).select("statistics", label.alias("label"))
        )
        features = FourierFeatures.draw(*_means_and_stddevs(examples), settings)
        gram, moments = _normal_equations(examples, features)
        if not gram.any():
            return QualityModel(features, moments, np.zeros(1), np.ones(1))
        # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked, as Spark's has.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + settings.ridge) @ eigenvectors.T
        weights = inverse @ moments
        curve = _fit_isotonic_curve(
            _leave_one_out_scores(examples, features, weights, inverse)
        )
        return QualityModel(features, weights, *curve)


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose text scores at least ``threshold``, preserving all columns."""
    return docs.filter(model.score(text_statistics(col("text"))) >= threshold)


def _means_and_stddevs(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute means and standard deviations, rounded so distributed summation order does not affect the model."""
    columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    agg_exprs = [
        array(*(F.round(coalesce(agg_func(column), lit(0.0)), 6) for column in columns))
        for agg_func in (avg, stddev_pop)
    ]
    means, stddevs = examples.agg(*agg_exprs).first()
    return np.array(means), np.maximum(stddevs, _MIN_DEVIATION)


def _iter_design_matrices(
    batches: Batches, features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield design matrices and labels in chunks of at most 2048 rows."""
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=2048):
            yield features(
                lists_to_matrix(chunk["statistics"], len(STATISTICS))
            ), chunk["label"].to_numpy()


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    def compute_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
        for design, labels in _iter_design_matrices(batches, features):
            yield np.append(design.T @ design, design.T @ labels)

    n_weights = len(features.phases) + 1
    totals = sum_over_partitions(
        examples, compute_partial_sums, (n_weights + 1) * n_weights
    ).reshape(-1, n_weights)
    return totals[:-1], totals[-1]


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> DataFrame:
    """Compute the ridge score each example would get from a model fitted on all other examples."""

    def score_batches(batches: Batches) -> Batches:
        for design, labels in _iter_design_matrices(batches, features):
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            loo_scores = (design @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch(
                {"score": np.clip(loo_scores, *_SCORE_LIMITS), "label": labels}
            )

    return examples.mapInArrow(score_batches, "score double, label double")


def _fit_isotonic_curve(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    binned = scored.groupBy(F.round("score", _SCORE_DECIMALS).alias("score")).agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    model = IsotonicRegression(featuresCol="score", weightCol="weight").fit(
        stage(binned.repartition(1))
    )
    return model.boundaries.toArray(), np.clip(model.predictions.toArray(), 0, 1)
