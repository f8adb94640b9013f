"""Category price statistics with outliers removed by iterative sigma clipping of log prices.

The history is scanned once and aggregated to counts per category and price. A category's retained prices
always form a single interval, so the state between iterations is one row per category, and each iteration
processes only the categories that have not converged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, log1p

from pricemend.functions.aggregates import stddev_from_squared_deviations
from pricemend.operators.skew import join_lookup
from pricemend.sources.workspace import materialize_small, materialize

CLIP_DEVIATIONS = 3.0
MAX_CLIP_PASSES = 20
_TOLERANCE = 1e-9


def clipped_category_stats(
    history: DataFrame,
    n_sigma: float = CLIP_DEVIATIONS,
    max_passes: int = MAX_CLIP_PASSES,
) -> DataFrame:
    """Compute category price statistics after sigma clipping log prices at ``n_sigma`` standard deviations."""
    valid_df = history.filter(isnotnull("cat_id") & (col("price") > 0))
    price_counts = materialize(
        valid_df.groupBy("cat_id", "price").agg(F.count("*").alias("weight"))
    )
    in_bounds = col("price").between(col("lowest_price"), col("highest_price"))
    is_inlier = (
        F.abs(log1p("price") - col("log_mean")) <= n_sigma * col("log_std") + _TOLERANCE
    )
    state_aggs = _next_state_aggregates()

    def compute_state(category_state: DataFrame, condition: Column) -> DataFrame:
        retained_df = join_lookup(
            price_counts, category_state, ["cat_id"], "inner"
        ).filter(condition)
        return retained_df.groupBy("cat_id").agg(*state_aggs)

    state = materialize_small(compute_state(_initial_state(price_counts), in_bounds))
    for iteration in range(max_passes):
        unconverged = state.filter(col("n_rounds") == iteration)
        if unconverged.isEmpty():
            break
        converged = state.filter(col("n_rounds") < iteration)
        state = materialize_small(
            converged.unionByName(compute_state(unconverged, in_bounds & is_inlier))
        )
    # Aggregate once more so squared deviations are summed around the final mean, for the best precision.
    return compute_state(state, in_bounds).drop("log_mean", "log_std")


def _initial_state(price_counts: DataFrame) -> DataFrame:
    """Build a state that retains all prices. Its means are unweighted and used only for centering."""
    return price_counts.groupBy("cat_id").agg(
        F.sum("weight").alias("n_rows"),
        F.sum("weight").alias("n_kept"),
        lit(0).alias("n_rounds"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        avg("price").alias("cat_avg_price"),
        avg(log1p("price")).alias("log_mean"),
    )


def _next_state_aggregates() -> list[Column]:
    """Return the aggregates that compute a category's next state from its retained prices and current state."""
    has_dropped_rows = F.sum("weight") < F.max("n_kept")
    return [
        F.max("n_rows").alias("n_rows"),
        F.sum("weight").alias("n_kept"),
        (F.max("n_rounds") + has_dropped_rows.cast("int")).alias("n_rounds"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        *_weighted_moments(col("price"), "cat_avg_price", "cat_price_std"),
        *_weighted_moments(log1p("price"), "log_mean", "log_std"),
    ]


def _weighted_moments(value: Column, mean_col: str, stddev_col: str) -> list[Column]:
    """Return the weighted mean and standard deviation, centering on the previous mean for numerical stability."""
    count = F.sum("weight")
    offset = value - col(mean_col)
    mean_offset = F.sum(col("weight") * offset) / count
    squared_deviations = (
        F.sum(col("weight") * offset * offset) - count * mean_offset * mean_offset
    )
    return [
        (F.max(mean_col) + mean_offset).alias(mean_col),
        stddev_from_squared_deviations(
            squared_deviations, count, F.min("price"), F.max("price")
        ).alias(stddev_col),
    ]
