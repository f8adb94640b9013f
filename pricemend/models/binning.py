"""Bin each feature once so that all trees in a training run split on the same bin edges."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log2, sqrt, when

from pricemend.models.batches import (
    HISTOGRAM_SCHEMA,
    compute_histograms,
    deserialize_batches,
)

FIRST_BIN = 1

# Each histogram cell groups values within 0.07% of each other, bounding the histogram size regardless of row count.
_CELLS_PER_DOUBLING = 1024
# Zero means "none" for counts, discounts and page prices, so it never shares a bin with larger values.
_ABOVE_ZERO = 1e-50


def null_fill_value(median: float) -> float:
    """Return the value used to impute nulls: the next float above ``median``.

    Nulls take the same branch as the median unless a tree splits off their dedicated bin.
    """
    return math.nextafter(median, math.inf)


@dataclass(frozen=True)
class Binning:
    """The ascending bin ``edges`` and the median of each feature, in feature order."""

    edges: Mapping[str, tuple[float, ...]]
    medians: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, n_bins: Mapping[str, int]) -> Binning:
        """Fit approximately ``n_bins`` bins per feature from a single histogram of all rows.

        Bins are balanced on the square root of the counts so that sparse tails are also resolved.
        Counts are exact, so the edges do not depend on partitioning. An all-null feature gets a median of 0.
        """
        values_df = df.selectExpr(
            f"posexplode(array({', '.join(n_bins)})) AS (slot, low)"
        ).dropna()
        return cls._of_parts(
            values_df.selectExpr("*", "low AS high", "1L AS count"), n_bins
        )

    @classmethod
    def fit_stowed(cls, serialized_df: DataFrame, n_bins: Mapping[str, int]) -> Binning:
        """Fit the same bins as ``fit`` from serialized batches, with each task counting column by column."""
        partial_histograms = serialized_df.select("batch").mapInArrow(
            lambda batches: compute_histograms(
                deserialize_batches(batches), list(n_bins), _CELLS_PER_DOUBLING
            ),
            HISTOGRAM_SCHEMA,
        )
        return cls._of_parts(partial_histograms, n_bins)

    @classmethod
    def _of_parts(
        cls, partial_histograms: DataFrame, n_bins: Mapping[str, int]
    ) -> Binning:
        low, count = col("low"), col("count")
        histogram = partial_histograms.groupBy(
            "slot", low > 0, floor(log2(F.abs(low)) * _CELLS_PER_DOUBLING)
        ).agg(
            F.min(low).alias("low"),
            F.max("high").alias("high"),
            F.sum(count).alias("count"),
        )
        feature_window = Window.partitionBy("slot")
        weight = sqrt(count)
        running_window = feature_window.orderBy("low")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        quantile = (F.sum(weight).over(running_window) - weight / 2) / F.sum(
            weight
        ).over(full_window)
        target_bins = expr(f"array({', '.join(map(str, n_bins.values()))})[slot]")
        median_candidate = when(
            2 * F.sum(count).over(running_window) >= F.sum(count).over(full_window),
            col("low"),
        )
        bins = (
            histogram.withColumns(
                {"bin": floor(quantile * target_bins), "past_half": median_candidate}
            )
            .groupBy("slot", "bin")
            .agg(
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                F.min("past_half").alias("past_half"),
            )
            .collect()
        )

        edges, medians = {}, {}
        for feature_idx, name in enumerate(n_bins):
            feature_bins = sorted(row for row in bins if row.slot == feature_idx)
            medians[name] = next(
                (row.past_half for row in feature_bins if row.past_half is not None),
                0.0,
            )
            midpoints = (
                (left.high + right.low) / 2 for left, right in pairwise(feature_bins)
            )
            fill_value = null_fill_value(medians[name])
            edges[name] = tuple(
                sorted(
                    {
                        *midpoints,
                        _ABOVE_ZERO,
                        fill_value,
                        math.nextafter(fill_value, math.inf),
                    }
                )
            )
        return cls(edges, medians)

    @property
    def last_bin(self) -> int:
        """The highest bin number of any feature."""
        return FIRST_BIN + max(map(len, self.edges.values()))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns, which must be non-null, with a ``bins`` array of their bin numbers."""
        feature_cols = list(self.edges)
        bin_cols = [f"{name}_bin" for name in self.edges]
        splits = [[-math.inf, *edges, math.inf] for edges in self.edges.values()]
        binned_df = Bucketizer(
            inputCols=feature_cols, outputCols=bin_cols, splitsArray=splits
        ).transform(df)
        bins_sql = ", ".join(f"smallint({name} + {FIRST_BIN})" for name in bin_cols)
        return binned_df.selectExpr(
            *(name for name in df.columns if name not in feature_cols),
            f"array({bins_sql}) AS bins",
        )

    def ceilings(self) -> list[list[float]]:
        """Return each feature's inclusive bin upper bounds, indexed by bin number starting at 0."""
        return [
            [-math.inf] * FIRST_BIN
            + [math.nextafter(edge, -math.inf) for edge in edges]
            for edges in self.edges.values()
        ]
