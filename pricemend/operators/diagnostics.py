"""Prediction error breakdowns by calibration level, history depth and price age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    row_number,
    when,
)

from pricemend.operators.calibration import (
    filter_holdout_rows,
    unpivot_tier_predictions,
)
from pricemend.operators.cleaning import add_capture_date
from pricemend.operators.daily import compute_daily_closes
from pricemend.operators.entity_stats import MIN_PRICES
from pricemend.operators.metrics import absolute_error, summarize_errors
from pricemend.operators.quantiles import aggregate_with_medians
from pricemend.operators.skew import join_lookup
from pricemend.sources.workspace import materialize


def error_by_level(calibrated: DataFrame) -> DataFrame:
    """Compare raw and calibrated errors per tier and factor level on holdout (non-anchor) rows."""
    errors = filter_holdout_rows(calibrated).select(
        "tier",
        "factor_level",
        absolute_error("raw_price").alias("raw"),
        absolute_error("calibrated_price").alias("calibrated"),
    )
    summary = aggregate_with_medians(
        materialize(errors),
        ["tier", "factor_level"],
        {"raw_median_ae": "raw", "calibrated_median_ae": "calibrated"},
        count("*").alias("n_rows"),
        avg("raw").alias("raw_mae"),
        avg("calibrated").alias("calibrated_mae"),
    )
    metric_cols = ["raw_mae", "raw_median_ae", "calibrated_mae", "calibrated_median_ae"]
    return summary.select("tier", "factor_level", "n_rows", *metric_cols)


def error_by_depth(
    scored: DataFrame, history: DataFrame, min_prices: int = MIN_PRICES
) -> DataFrame:
    """Summarize errors by tier and variant history depth at capture time (``unseen``, ``thin`` or ``known``).

    Depth is derived from the timestamps of each variant's first and ``min_prices``-th prices,
    which avoids joining every capture to its variant's full history.
    """
    variant_window = Window.partitionBy("model_id").orderBy("captured_at")
    depth_cutoffs = (
        history.filter(isnotnull("price"))
        .select(
            "model_id", "captured_at", row_number().over(variant_window).alias("place")
        )
        .filter(col("place") <= min_prices)
        .groupBy("model_id")
        .agg(
            F.min("captured_at").alias("seen_from"),
            when(count("*") == min_prices, F.max("captured_at")).alias("known_from"),
        )
    )
    depth = (
        when(col("known_from") < col("captured_at"), "known")
        .when(col("seen_from") < col("captured_at"), "thin")
        .otherwise("unseen")
    )
    valid_df = scored.dropna(subset=["price", "global_score", "product_score"])
    with_depth = join_lookup(valid_df, depth_cutoffs, ["model_id"]).withColumn(
        "depth", depth
    )
    return summarize_errors(
        unpivot_tier_predictions(with_depth), ["depth", "tier"], "raw_price"
    )


def last_price_error_by_age(history: DataFrame) -> DataFrame:
    """Summarize errors by price age for a baseline that predicts the variant's previous daily close."""
    variant_window = Window.partitionBy("model_id").orderBy("capture_date")
    previous_closes = compute_daily_closes(history).select(
        "model_id",
        "capture_date",
        lag("price").over(variant_window).alias("predicted"),
        datediff("capture_date", lag("capture_date").over(variant_window)).alias(
            "age_days"
        ),
    )
    priced_df = add_capture_date(history.filter(isnotnull("price")))
    n_unchanged = count_if(col("abs_error") == 0).alias("n_unchanged")
    predictions = join_lookup(priced_df, previous_closes, ["model_id", "capture_date"])
    return summarize_errors(predictions, ["age_days"], "predicted", n_unchanged)
