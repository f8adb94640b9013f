"""Numeric feature engineering for both model tiers.

Features with a missing input column are skipped. Missing values remain null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    hour,
    lit,
    month,
    try_divide,
    try_subtract,
    weekday,
)

from pricemend.functions.prices import (
    discount_depth,
    has_promotion,
    log1p_amount,
    ratio_or_one,
)
from pricemend.functions.times import days_between, timestamp_ntz_literal
from pricemend.operators import brands
from pricemend.operators.attributes import backfill_attributes
from pricemend.operators.cleaning import fill_brand
from pricemend.operators.entity_stats import LISTING_KEY
from pricemend.operators.fitted_state import STATISTICS_TABLES, TABLE_KEYS, FittedState
from pricemend.operators.skew import join_lookup, enrich_distinct_keys
from pricemend.schema import ATTRIBUTE_COLUMNS, get_existing_columns

# Model inputs in a fixed order: 35 listing features, followed by 22 price history features.
TIME_FEATURES = (
    "day_of_week",
    "day_of_month",
    "month",
    "is_weekend",
    "hour",
    "days_since_start",
)
BASE_FEATURES = TIME_FEATURES + tuple("""
    shop_rating shop_response_rate shop_follower_count log_shop_follower_count shop_engagement_score
    review_rating total_rating_count log_total_rating_count cmt_count log_cmt_count
    item_price_min item_price_max item_price_range item_price_range_ratio
    raw_discount show_discount discount_depth has_promotion price_before_discount
    is_free_shipping is_pre_order is_official_shop is_verified is_preferred_plus_seller
    brand_encoded brand_freq
    cat_id cat_avg_price cat_price_std
    """.split())
ENTITY_FEATURES = tuple("""
    model_price_mean model_price_std model_price_median model_price_min model_price_max
    model_price_last model_price_count model_price_momentum model_price_cv
    item_price_mean item_price_std item_price_median item_price_last item_price_count
    shop_avg_price shop_price_std shop_product_count
    shop_cat_avg_price shop_cat_price_std shop_cat_count
    price_vs_cat_ratio price_vs_shop_ratio
    """.split())
FEATURES = BASE_FEATURES + ENTITY_FEATURES

_SATURDAY = 5

# Maps each listing feature to its formula and input columns.
_LISTING_FORMULAS: dict[str, tuple[Callable[..., Column], list[str]]] = {
    "discount_depth": (discount_depth, ["price", "price_before_discount"]),
    "has_promotion": (has_promotion, ["promotion_id"]),
    "log_shop_follower_count": (log1p_amount, ["shop_follower_count"]),
    "log_total_rating_count": (log1p_amount, ["total_rating_count"]),
    "log_cmt_count": (log1p_amount, ["cmt_count"]),
    "shop_engagement_score": (
        lambda rating, followers: rating * log1p_amount(followers),
        ["shop_rating", "shop_follower_count"],
    ),
    "item_price_range": (try_subtract, ["item_price_max", "item_price_min"]),
    "item_price_range_ratio": (ratio_or_one, ["item_price_max", "item_price_min"]),
}
LISTING_FEATURES = tuple(_LISTING_FORMULAS)


def add_temporal_features(df: DataFrame, origin: datetime | None) -> DataFrame:
    """Add calendar features, with Monday as day 0, and the fractional days since ``origin``."""
    captured_at = col("captured_at")
    return df.withColumns(
        {
            "day_of_week": weekday(captured_at),
            "day_of_month": dayofmonth(captured_at),
            "month": month(captured_at),
            "is_weekend": (weekday(captured_at) >= _SATURDAY).cast("int"),
            "hour": hour(captured_at),
            "days_since_start": days_between(
                timestamp_ntz_literal(origin), captured_at
            ),
        }
    )


def add_listing_features(df: DataFrame) -> DataFrame:
    """Add the discount, promotion, engagement, price-range and log-count features."""
    return df.withColumns(
        {
            name: formula(*map(col, input_cols))
            for name, (formula, input_cols) in _LISTING_FORMULAS.items()
            if get_existing_columns(df, input_cols) == input_cols
        }
    )


def attach_statistics(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join all five statistics tables and add the variant-to-category and variant-to-shop price ratios.

    Each table is joined independently, and its columns are null for unmatched join keys.
    """
    for name in STATISTICS_TABLES:
        df = join_lookup(df, tables[name], TABLE_KEYS[name])

    def compute_price_ratio(avg_price_col: str) -> Column:
        return coalesce(try_divide("model_price_mean", avg_price_col), lit(1.0))

    return df.withColumns(
        {
            "price_vs_cat_ratio": compute_price_ratio("cat_avg_price"),
            "price_vs_shop_ratio": compute_price_ratio("shop_avg_price"),
        }
    )


def featurize_observed(
    cleaned: DataFrame, state: FittedState, listings: DataFrame | None = None
) -> DataFrame:
    """Add all features to cleaned captures that have their own attributes.

    Passing ``listings`` avoids an extra scan. It must include every listing in ``cleaned``.
    """
    key_cols = get_existing_columns(cleaned, LISTING_KEY)
    known_listings = None if listings is None else fill_brand(listings)
    enriched_df = enrich_distinct_keys(
        cleaned, key_cols, lambda df: _attach_history(df, state), known_listings
    )
    return add_listing_features(add_temporal_features(enriched_df, state.origin))


def featurize_gaps(gaps: DataFrame, state: FittedState) -> DataFrame:
    """Add all features using only the capture key, ignoring any input prices or attributes."""

    def enrich_listings(listings: DataFrame) -> DataFrame:
        return _attach_history(
            backfill_attributes(listings, state.tables["attributes"]), state
        )

    masked_df = gaps.drop(*ATTRIBUTE_COLUMNS).withColumn(
        "price", lit(None).cast("bigint")
    )
    enriched_df = enrich_distinct_keys(
        masked_df, ["shop_id", "item_id", "model_id"], enrich_listings
    )
    return add_listing_features(add_temporal_features(enriched_df, state.origin))


def feature_matrix(features_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, followed by the available features in order, cast to double."""
    cast_exprs = [
        f"CAST({name} AS DOUBLE) AS {name}"
        for name in get_existing_columns(features_df, FEATURES)
    ]
    return features_df.selectExpr(*leading_cols, *cast_exprs)


def _attach_history(listings: DataFrame, state: FittedState) -> DataFrame:
    listings = attach_statistics(listings, state.tables)
    if "brands" in state.tables and "brand" in listings.columns:
        return brands.encode(listings, state.tables["brands"])
    return listings
