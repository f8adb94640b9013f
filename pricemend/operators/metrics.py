"""Error metrics for predicted versus actual prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    sqrt,
    when,
)

from pricemend.functions.prices import round_price
from pricemend.operators.quantiles import aggregate_with_medians
from pricemend.operators.reshape import stack
from pricemend.sources.workspace import create_local_df, materialize

METRICS = ("mae", "rmse", "mape_pct", "median_ae")
CORRECTIONS = {"none": "raw_price", "hierarchical": "calibrated_price"}

# The rows of the comparison table: tier, correction and display name.
APPROACHES = (
    ("global", "none", "Tier 1 — Global (no calibration)"),
    ("global", "hierarchical", "Tier 1 — Global (calibrated)"),
    ("product", "none", "Tier 2 — Product (no calibration)"),
    ("product", "hierarchical", "Tier 2 — Product (calibrated)"),
)


def mean_errors(error: Column) -> list[Column]:
    """Build the ``mae``, ``rmse`` and ``mape_pct`` aggregates. MAPE covers positive prices only."""
    abs_error, price = F.abs(error), col("price")
    mae = avg(abs_error)
    return [
        mae.alias("mae"),
        # When all errors are equal, floating-point rounding could otherwise put RMSE below MAE.
        greatest(sqrt(avg(abs_error * abs_error)), mae).alias("rmse"),
        (avg(when(price > 0, abs_error / price)) * 100).alias("mape_pct"),
    ]


def absolute_error(prediction_col: str) -> Column:
    """Return the absolute difference between ``price`` and ``prediction_col``."""
    return F.abs(col("price").cast("double") - col(prediction_col))


def summarize_errors(
    df: DataFrame, keys: Sequence[str], prediction_col: str, *extra_aggregates: Column
) -> DataFrame:
    """Compute ``n_rows`` and the four metrics per group, over rows with both a price and a prediction.

    ``extra_aggregates`` may reference ``price`` and ``abs_error``.
    """
    errors = df.select(
        *keys, "price", absolute_error(prediction_col).alias("abs_error")
    )
    return aggregate_with_medians(
        materialize(errors.filter(isnotnull("price") & isnotnull("abs_error"))),
        keys,
        {"median_ae": "abs_error"},
        count("*").alias("n_rows"),
        *extra_aggregates,
        *mean_errors(col("abs_error")),
    )


def unpivot_corrections(calibrated: DataFrame) -> DataFrame:
    """Unpivot the raw and calibrated prices into ``predicted``, with one row per ``correction``."""
    return stack(calibrated, "correction", "predicted", CORRECTIONS)


def build_comparison_table(summary: DataFrame) -> DataFrame:
    """Format metrics by tier and correction as an ordered, rounded table of the four approaches."""
    approaches = create_local_df(
        summary.sparkSession,
        [(sort_order, *approach) for sort_order, approach in enumerate(APPROACHES)],
        "place int, tier string, correction string, approach string",
    )
    return (
        approaches.join(summary, ["tier", "correction"], "left")
        .orderBy("place")
        .select(
            "approach",
            round_price(col("mae")).alias("mae"),
            round_price(col("rmse")).alias("rmse"),
            bround("mape_pct", 2).alias("mape_pct"),
            round_price(col("median_ae")).alias("median_ae"),
        )
    )


def category_errors(calibrated: DataFrame) -> DataFrame:
    """Compute per-category error metrics for one tier's ``calibrated_price``, highest MAE first."""
    categorized = calibrated.filter(isnotnull("cat_id"))
    summary = summarize_errors(categorized, ["cat_id"], "calibrated_price")
    return summary.orderBy(desc("mae"), "cat_id")
