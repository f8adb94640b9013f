"""Cold-start handling for products with no price history.

MLlib trees do not accept nulls, and every training row has its variant's statistics, so each tier imputes its
own inputs. A missing price level falls back to the closest available source: the item, the price range on its
page, the shop within the category, the shop, and then the category. Missing counts become 0, and all other
features use their training median. The feature matrices themselves keep their nulls.

A fallback price is less reliable than the variant's own. Copies of some training rows with their history
masked let a tier learn how reliable each fallback is.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from pricemend.models.binning import null_fill_value
from pricemend.operators.features import BASE_FEATURES, ENTITY_FEATURES, TIME_FEATURES

_VARIANT_LEVELS = (
    "model_price_mean",
    "model_price_median",
    "model_price_min",
    "model_price_max",
    "model_price_last",
)
# A shop has few items per category, so trees also treat their average as an item-level price.
_ITEM_LEVELS = (
    "item_price_mean",
    "item_price_median",
    "item_price_last",
    "shop_cat_avg_price",
)
_PAGE_RANGE = ("item_price_min", "item_price_max")
_COUNTS = (
    "model_price_count",
    "item_price_count",
    "shop_product_count",
    "shop_cat_count",
)
_RATIO_DENOMINATORS = {
    "price_vs_cat_ratio": "cat_avg_price",
    "price_vs_shop_ratio": "shop_avg_price",
}

MASKED_PER_THOUSAND = 30
_HAS_MASKED_COPY = f"NOT is_early_stop AND pmod(key, 1000) < {MASKED_PER_THOUSAND}"

# Above this coefficient of variation, an average is dominated by a few outlier prices.
_MAX_VARIATION = 2
# With fewer variants than this, a shop's average leaks the price of each of its items.
_MIN_SHOP_VARIANTS = 10


def build_imputation_exprs(medians: Mapping[str, float]) -> dict[str, str]:
    """Return a non-null SQL expression for each feature in ``medians``, referencing no other columns.

    Casting to single precision removes the floating-point noise of distributed sums.
    """

    def col_or_null(name: str) -> str:
        return f"float({name if name in medians else 'NULL'})"

    def coalesce_with_median(name: str, *candidates: str) -> str:
        return f"coalesce({', '.join(candidates)}, {null_fill_value(medians.get(name, 0.0))!r}D)"

    page_min, page_max = map(col_or_null, _PAGE_RANGE)
    history_prices = [
        col_or_null("model_price_median"),
        col_or_null("item_price_median"),
    ]
    page_price = f"if({page_min} > 0 AND {page_max} > 0, sqrt({page_min}) * sqrt({page_max}), NULL)"
    group_prices = [
        f"if({col_or_null(f'{group}_price_std')} <= {_MAX_VARIATION} * {average}, {average}, NULL)"
        for group in ("shop_cat", "shop", "cat")
        for average in [col_or_null(f"{group}_avg_price")]
    ]
    price_level = coalesce_with_median(
        "model_price_median", *history_prices, page_price, *group_prices
    )

    def impute_feature(name: str) -> str:
        if name in _VARIANT_LEVELS + _ITEM_LEVELS:
            return f"coalesce({col_or_null(name)}, float({price_level}))"
        if name in _PAGE_RANGE:
            return f"coalesce({col_or_null(name)}, {', '.join(history_prices)}, 0F)"
        if name in _COUNTS:
            return f"coalesce({col_or_null(name)}, 0F)"
        if name in _RATIO_DENOMINATORS:
            fallback_ratio = f"float(try_divide({price_level}, {coalesce_with_median(_RATIO_DENOMINATORS[name], col_or_null(_RATIO_DENOMINATORS[name]))}))"
            return coalesce_with_median(
                name,
                f"if({history_prices[0]} IS NULL, {fallback_ratio}, {col_or_null(name)})",
            )
        return coalesce_with_median(name, col_or_null(name))

    return {name: f"double({impute_feature(name)})" for name in medians}


def is_plain(features: Sequence[str]) -> str:
    """Return a SQL predicate for training rows that have no masked copy and need at most median imputation."""
    fallback_features = (
        *_VARIANT_LEVELS,
        *_ITEM_LEVELS,
        *_PAGE_RANGE,
        *_COUNTS,
        *_RATIO_DENOMINATORS,
    )
    not_null_checks = [
        f"{name} IS NOT NULL" for name in fallback_features if name in features
    ]
    return " AND ".join([f"({_HAS_MASKED_COPY}) IS NOT TRUE", *not_null_checks])


def imputes_only_nulls(features: Collection[str]) -> bool:
    """Return whether imputation changes only nulls. Without ``model_price_median``, ratios are always recomputed."""
    return "model_price_median" in features or _RATIO_DENOMINATORS.keys().isdisjoint(
        features
    )


def with_masked_copies(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Append copies of sampled rows, flagged ``is_hidden`` and masked to simulate a new variant, item or shop.

    ``df`` must have a hashed ``key`` and ``is_early_stop``; early-stopping rows are never copied. Half of the
    copies expose only a capture key, as a gap does. Statistics dominated by the masked product's own prices
    are masked too, as are time features, which would let trees memorize individual copies.
    No copies are added unless ``features`` includes all entity features.
    """
    original_df = df.selectExpr("*", "false AS is_hidden")
    if not set(ENTITY_FEATURES) <= set(features):
        return original_df
    mask_depth = "pmod(xxhash64(key, 'depth'), 3)"
    is_key_only = "pmod(xxhash64(key, 'bare'), 2) = 0"
    is_item_masked = f"({mask_depth} > 0 OR 2 * model_price_count > item_price_count)"
    is_shop_masked = f"({mask_depth} > 1 OR {is_item_masked} AND shop_product_count < {_MIN_SHOP_VARIANTS})"

    def mask_feature(name: str) -> str:
        if name.startswith(("model_", "price_vs_")) or name in (
            "discount_depth",
            *TIME_FEATURES,
        ):
            is_masked = "true"
        elif name in BASE_FEATURES:
            is_masked = is_key_only
        elif name.startswith("shop_cat_"):
            is_masked = f"{is_key_only} OR {is_shop_masked} OR {is_item_masked} AND 2 * item_price_count > shop_cat_count"
        else:
            is_masked = is_item_masked if name.startswith("item_") else is_shop_masked
        return f"if({is_masked}, NULL, {name}) AS {name}"

    sampled_df = df.filter(_HAS_MASKED_COPY)
    columns = [mask_feature(name) if name in features else name for name in df.columns]
    return original_df.unionByName(sampled_df.selectExpr(*columns, "true AS is_hidden"))
