"""Price statistics for variants, items, shops and categories.

Variant and item statistics need exact medians, so each aggregates the history directly. Shop and category
statistics are rolled up from pre-aggregated summaries, so they share a single scan. Null prices are ignored,
but an entity with only null prices still gets a row. Null categories are excluded from category statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    isnotnull,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from pricemend.functions.aggregates import (
    sample_stddev,
    stddev_from_squared_deviations,
    latest_non_null,
    merge_squared_deviations,
    price_moments,
    coefficient_of_variation,
)
from pricemend.functions.prices import log1p_amount
from pricemend.functions.times import days_between, timestamp_ntz_literal
from pricemend.operators.quantiles import aggregate_with_medians
from pricemend.schema import ENTITY_KEYS, get_existing_columns

# Minimum number of prices for an entity's own history to be considered reliable.
MIN_PRICES = 5
MIN_TREND_POINTS = 3

# A listing is a unique combination of variant, item, shop, category and brand.
LISTING_KEY = (*ENTITY_KEYS.values(), "brand")


def time_origin(df: DataFrame) -> datetime | None:
    """Return the earliest capture timestamp, used as the origin for elapsed days."""
    return df.agg(F.min("captured_at")).first()[0]


def variant_stats(
    history: DataFrame, *extra_aggs: Column, listings: DataFrame | None = None
) -> DataFrame:
    """Compute price summary statistics, volatility, the latest price and any ``extra_aggs`` per variant."""
    return aggregate_with_medians(
        history,
        ["model_id"],
        {"model_price_median": "price"},
        F.count("price").alias("model_price_count"),
        avg("price").alias("model_price_mean"),
        sample_stddev("price").alias("model_price_std"),
        F.min("price").alias("model_price_min"),
        F.max("price").alias("model_price_max"),
        latest_non_null("price").alias("model_price_last"),
        coefficient_of_variation("price").alias("model_price_cv"),
        *extra_aggs,
        sizes=listings,
    )


def variant_momentum(history: DataFrame) -> DataFrame:
    """Compute each variant's least-squares slope of log price per day and its number of data points."""
    grouped = _add_trend_points(history, time_origin(history)).groupBy("model_id")
    return grouped.agg(F.count("_y").alias("n_points"), _momentum())


def variant_stats_with_momentum(
    history: DataFrame, origin: datetime | None, listings: DataFrame | None = None
) -> DataFrame:
    """Compute ``variant_stats`` and momentum in one pass, given ``time_origin`` and ``summarize_listings`` results."""
    return variant_stats(
        _add_trend_points(history, origin), _momentum(), listings=listings
    )


def _add_trend_points(history: DataFrame, origin: datetime | None) -> DataFrame:
    """Add elapsed days and log price for non-negative prices. ``origin`` only matters for numerical precision."""
    days = days_between(timestamp_ntz_literal(origin), col("captured_at"))
    return history.withColumns(
        {"_x": when(col("price") >= 0, days), "_y": log1p_amount(col("price"))}
    )


def _momentum() -> Column:
    """Return the regression slope, or 0 if there are too few points or either time or price is constant."""
    has_trend = (
        (F.count("_y") >= MIN_TREND_POINTS)
        & (F.min("_x") < F.max("_x"))
        & (F.min("_y") < F.max("_y"))
    )
    return (
        when(has_trend, regr_slope("_y", "_x"))
        .otherwise(0.0)
        .alias("model_price_momentum")
    )


def item_stats(history: DataFrame, listings: DataFrame | None = None) -> DataFrame:
    """Compute price summary statistics and the latest price per item, across all its variants."""
    return aggregate_with_medians(
        history,
        ["item_id"],
        {"item_price_median": "price"},
        F.count("price").alias("item_price_count"),
        avg("price").alias("item_price_mean"),
        sample_stddev("price").alias("item_price_std"),
        latest_non_null("price").alias("item_price_last"),
        sizes=listings,
    )


def summarize_listings(
    history: DataFrame, keys: Sequence[str] = LISTING_KEY
) -> DataFrame:
    """Aggregate the row count, first capture timestamp and price moments by listing, or by coarser ``keys``."""
    return history.groupBy(*get_existing_columns(history, keys)).agg(
        F.count("*").alias("n_rows"),
        F.min("captured_at").alias("captured_at"),
        *price_moments(),
    )


def _mean_and_stddev(prefix: str) -> list[Column]:
    count = F.sum("price_count")
    squared_deviations = merge_squared_deviations("spread", "price_count", "total")
    return [
        try_divide(F.sum("total"), count).alias(f"{prefix}_avg_price"),
        stddev_from_squared_deviations(
            squared_deviations, count, F.min("price_min"), F.max("price_max")
        ).alias(f"{prefix}_price_std"),
    ]


def shop_stats(listings: DataFrame) -> DataFrame:
    """Roll up ``summarize_listings`` output to price mean, standard deviation and variant count per shop."""
    variant_count = count_distinct("model_id").alias("shop_product_count")
    return listings.groupBy("shop_id").agg(*_mean_and_stddev("shop"), variant_count)


def category_stats(listings: DataFrame) -> DataFrame:
    """Roll up ``summarize_listings`` output to price mean and standard deviation per category."""
    return (
        listings.filter(isnotnull("cat_id"))
        .groupBy("cat_id")
        .agg(*_mean_and_stddev("cat"))
    )


def shop_category_stats(listings: DataFrame) -> DataFrame:
    """Roll up ``summarize_listings`` output to price mean, standard deviation and count per shop and category."""
    grouped = listings.filter(isnotnull("cat_id")).groupBy("shop_id", "cat_id")
    return grouped.agg(
        *_mean_and_stddev("shop_cat"), F.sum("price_count").alias("shop_cat_count")
    )


def compute_median_prices(history: DataFrame, key: str, output_col: str) -> DataFrame:
    """Compute the exact median price as ``output_col`` for each entity with at least ``MIN_PRICES`` prices."""
    priced_df = history.filter(isnotnull("price"))
    medians = aggregate_with_medians(
        priced_df, [key], {output_col: "price"}, F.count("*").alias("n_prices")
    )
    return medians.filter(col("n_prices") >= MIN_PRICES).drop("n_prices")


def find_most_volatile_variants(history: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` most volatile variants per category, among those with at least ``MIN_PRICES`` prices."""
    variants = history.groupBy("model_id").agg(
        latest_non_null("cat_id").alias("cat_id"),
        F.count("price").alias("model_price_count"),
        coefficient_of_variation("price").alias("model_price_cv"),
    )
    # A positive coefficient of variation implies a positive mean and at least two distinct prices.
    candidates = variants.filter(
        isnotnull("cat_id")
        & (col("model_price_count") >= MIN_PRICES)
        & (col("model_price_cv") > 0)
    )
    rank_window = Window.partitionBy("cat_id").orderBy(
        F.round("model_price_cv", 6).desc(), "model_id"
    )
    ranked = candidates.withColumn("volatility_rank", row_number().over(rank_window))
    return ranked.filter(col("volatility_rank") <= top_n).select(
        "cat_id", "volatility_rank", "model_id", "model_price_count", "model_price_cv"
    )
