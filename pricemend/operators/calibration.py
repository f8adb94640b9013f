"""Calibrate predictions using anchors, the few prices that were checked manually on the same day.

The operators work on any model's predictions. They expect them in ``raw_price``, alongside the entity
keys, ``price`` and ``is_anchor``. ``scope`` lists the columns on which anchors and rows must match, so
a single query plan calibrates all days and tiers independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expm1,
    isnotnull,
    lit,
    when,
)

from pricemend.functions.prices import floor_at_zero, price_from_score, ratio_or_one
from pricemend.functions.times import capture_date
from pricemend.operators.quantiles import aggregate_with_medians
from pricemend.operators.reshape import stack
from pricemend.operators.skew import join_lookup, filter_by_keys
from pricemend.schema import ENTITY_KEYS, TIERS
from pricemend.sources.workspace import materialize_small, materialize

FACTOR_LEVELS = (*ENTITY_KEYS, "global")
NO_LEVEL = "none"
MIN_CATEGORY_ANCHORS = 2

PER_DAY = ("capture_date",)
PER_DAY_AND_TIER = ("capture_date", "tier")


def unpivot_tier_predictions(
    scored_df: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Unpivot to one row per non-null tier score, with ``capture_date``, ``score`` and ``raw_price``."""
    return (
        stack(scored_df, "tier", "score", {tier: f"{tier}_score" for tier in tiers})
        .filter(isnotnull("score"))
        .withColumns(
            {
                "capture_date": capture_date(),
                "raw_price": price_from_score(col("score")),
            }
        )
    )


def filter_anchors(df: DataFrame) -> DataFrame:
    """Return the rows that were selected for manual lookup and have a price."""
    return df.filter(col("is_anchor") & isnotnull("price"))


def filter_holdout_rows(df: DataFrame) -> DataFrame:
    """Return the priced non-anchor rows, on which calibration can be evaluated without leakage."""
    return df.filter(~col("is_anchor").eqNullSafe(True) & isnotnull("price"))


def add_anchor_ratios(anchors: DataFrame) -> DataFrame:
    """Add ``ratio``: actual price divided by predicted price, or 1 if the prediction is not positive."""
    return anchors.withColumn("ratio", ratio_or_one(col("price"), col("raw_price")))


def explode_factor_levels(anchors: DataFrame) -> DataFrame:
    """Explode each anchor into one row per group it belongs to, keyed by ``factor_level`` and ``entity_id``."""
    entities = {**ENTITY_KEYS, "global": lit(0).cast("bigint")}
    return stack(anchors, "factor_level", "entity_id", entities).filter(
        isnotnull("entity_id")
    )


def has_enough_anchors(count: Column) -> Column:
    """Check whether a group has enough anchors for a factor; categories are too heterogeneous to rely on just one."""
    return count >= when(
        col("factor_level") == "category", MIN_CATEGORY_ANCHORS
    ).otherwise(1)


def fit_factors(anchors: DataFrame, scope: Sequence[str] = PER_DAY) -> DataFrame:
    """Compute ``factor``, the exact median ratio, for every anchor group at all five levels."""
    return _compute_median_ratios(
        explode_factor_levels(add_anchor_ratios(anchors)), scope, {"factor": "ratio"}
    )


def fit_factors_for(
    df: DataFrame,
    anchors: DataFrame,
    scope: Sequence[str],
    levels: Sequence[str] = FACTOR_LEVELS,
) -> DataFrame:
    """Like ``fit_factors``, but only for groups at ``levels`` that ``df`` can use; for costly anchors that outnumber its rows."""
    group_keys = [*scope, "factor_level", "entity_id"]
    is_requested_level = col("factor_level").isin(*levels)
    ratios = (
        explode_factor_levels(add_anchor_ratios(anchors))
        .filter(is_requested_level)
        .select(*group_keys, "ratio")
    )
    matched_ratios = filter_by_keys(
        ratios, explode_factor_levels(df).filter(is_requested_level), group_keys
    )
    return _compute_median_ratios(
        materialize(matched_ratios), scope, {"factor": "ratio"}
    )


def _compute_median_ratios(
    ratios_by_level: DataFrame, scope: Sequence[str], median_cols: Mapping[str, str]
) -> DataFrame:
    group_keys = [*scope, "factor_level", "entity_id"]
    groups = aggregate_with_medians(
        ratios_by_level, group_keys, median_cols, F.count("*").alias("n_anchors")
    )
    return groups.filter(has_enough_anchors(col("n_anchors"))).select(
        *group_keys, "n_anchors", *median_cols
    )


def attach_factor(
    df: DataFrame,
    factors: DataFrame,
    scope: Sequence[str] = PER_DAY,
    default_factor: float | list[float] = 1.0,
) -> DataFrame:
    """Add each row's most specific ``factor`` and its ``factor_level``, falling back to ``default_factor`` and ``none``."""
    factor_cols = {level: f"_{level}_factor" for level in FACTOR_LEVELS}
    for level, name in factor_cols.items():
        join_keys = (
            [*scope, ENTITY_KEYS[level]] if level in ENTITY_KEYS else list(scope)
        )
        level_factors = factors.filter(col("factor_level") == level).withColumnsRenamed(
            {"entity_id": ENTITY_KEYS.get(level, "entity_id"), "factor": name}
        )
        df = join_lookup(df, level_factors.select(*join_keys, name), join_keys)
    matched_levels = [
        when(isnotnull(name), level) for level, name in factor_cols.items()
    ]
    output_cols = {
        "factor_level": coalesce(*matched_levels, lit(NO_LEVEL)),
        "factor": coalesce(*factor_cols.values(), lit(default_factor)),
    }
    return df.withColumns(output_cols).drop(*factor_cols.values())


def apply_factors(
    df: DataFrame, factors: DataFrame, scope: Sequence[str] = PER_DAY
) -> DataFrame:
    """Add ``factor_level``, ``factor`` and the non-negative ``calibrated_price``."""
    calibrated_price = floor_at_zero(col("raw_price") * col("factor"))
    return attach_factor(df, factors, scope).withColumn(
        "calibrated_price", calibrated_price
    )


def calibrate(df: DataFrame, scope: Sequence[str] = PER_DAY) -> DataFrame:
    """Calibrate all rows, including anchors, using the anchors in ``df``."""
    return apply_factors(df, materialize(fit_factors(filter_anchors(df), scope)), scope)


def calibrate_tiers_wide(
    scored_df: DataFrame, scope: Sequence[str] = PER_DAY
) -> DataFrame:
    """Add ``factor_level`` and each tier's calibrated ``<tier>_price`` to rows scored by all tiers.

    Because the tiers share their anchors, one set of joins can attach all their factors as an array.
    """
    df = scored_df.withColumn("capture_date", capture_date())
    raw_prices = {tier: price_from_score(col(f"{tier}_score")) for tier in TIERS}
    ratios = {
        f"{tier}_ratio": ratio_or_one(col("price"), price)
        for tier, price in raw_prices.items()
    }
    medians = _compute_median_ratios(
        explode_factor_levels(filter_anchors(df).withColumns(ratios)),
        scope,
        {name: name for name in ratios},
    )
    factors = materialize(medians.withColumn("factor", array(*ratios)).drop(*ratios))
    prices = {
        f"{tier}_price": floor_at_zero(raw_prices[tier] * col("factor")[index])
        for index, tier in enumerate(TIERS)
    }
    return (
        attach_factor(df, factors, scope, [1.0] * len(TIERS))
        .withColumns(prices)
        .drop("factor")
    )


def correct_bias(df: DataFrame, scope: Sequence[str] = PER_DAY) -> DataFrame:
    """Add the anchors' mean error, ``bias``, to get ``corrected_price``, as a simple alternative to factors.

    The error is computed from ``score``, before the predicted price is floored at 0.
    """
    error = col("price") - expm1("score")
    biases = filter_anchors(df).groupBy(*scope).agg(avg(error).alias("bias"))
    return (
        join_lookup(df, materialize_small(biases), scope)
        .fillna({"bias": 0.0})
        .withColumn("corrected_price", floor_at_zero(col("raw_price") + col("bias")))
    )


def summarize_factors(factors: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return the global ratio and the number of entities with a factor for each row of ``scopes``."""
    is_global = col("factor_level") == "global"
    level_by_count_col = dict(
        zip(("n_variants", "n_items", "n_shops", "n_categories"), ENTITY_KEYS)
    )
    summary = factors.groupBy(*scopes.columns).agg(
        F.max(when(is_global, col("n_anchors"))).alias("n_anchors"),
        F.max(when(is_global, col("factor"))).alias("global_ratio"),
        *(
            count_if(col("factor_level") == level).alias(name)
            for name, level in level_by_count_col.items()
        ),
    )
    return join_lookup(scopes, summary, scopes.columns).fillna(
        0, ["n_anchors", *level_by_count_col]
    )
