"""Select predictions and use them to impute missing prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from pricemend.functions.aggregates import latest_non_null
from pricemend.functions.prices import MAX_PRICE, price_from_score, round_price
from pricemend.operators.entity_stats import MIN_PRICES
from pricemend.operators.quantiles import aggregate_with_medians, table_median
from pricemend.operators.skew import join_lookup
from pricemend.schema import CAPTURE_KEY


def attach_history_depth(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add only the statistics that ``choose_prediction`` needs. Counts default to 0 for unseen IDs."""
    priced_df = history.filter(isnotnull("price"))
    variant_counts = priced_df.groupBy("model_id").agg(
        count("*").alias("model_price_count")
    )
    item_stats = priced_df.groupBy("item_id").agg(
        count("*").alias("item_price_count"),
        latest_non_null("price").alias("item_price_last"),
    )
    enriched_df = join_lookup(
        join_lookup(df, variant_counts, ["model_id"]), item_stats, ["item_id"]
    )
    return enriched_df.fillna(0, ["model_price_count", "item_price_count"])


def choose_prediction(scored: DataFrame, min_prices: int = MIN_PRICES) -> DataFrame:
    """Add ``source`` and ``raw_price``, applying cold-start fallbacks based on history depth.

    Use the product tier if the variant has at least ``min_prices`` prices. Otherwise use the item's
    latest price if the item meets that threshold, and fall back to the global tier if neither does.
    """
    has_variant_history = col("model_price_count") >= min_prices
    has_item_history = col("item_price_count") >= min_prices
    source = (
        when(has_variant_history, "product")
        .when(has_item_history, "item_last")
        .otherwise("global")
    )
    price = (
        when(has_variant_history, price_from_score(col("product_score")))
        .when(has_item_history, col("item_price_last").cast("double"))
        .otherwise(price_from_score(col("global_score")))
    )
    return scored.withColumns({"source": source, "raw_price": price})


def fill_gaps(calibrated: DataFrame) -> DataFrame:
    """Fill each gap with its rounded ``calibrated_price``. Anchors keep their price and get null factor columns."""
    is_gap = ~col("is_anchor")
    return calibrated.withColumns(
        {
            "price": when(is_gap, round_price(col("calibrated_price"))).otherwise(
                col("price")
            ),
            "factor_level": when(is_gap, col("factor_level")),
            "factor": when(is_gap, col("factor")),
            "was_filled": is_gap,
        }
    ).drop("calibrated_price")


def fill_by_key(
    df: DataFrame, predictions: DataFrame, order: str = "row_id"
) -> DataFrame:
    """Fill null prices from ``predictions``, which must contain the capture key, ``order`` and ``predicted``.

    Predictions are deduplicated by key, keeping the last by ``order``. Unmatched keys fall back to the
    variant's median prediction, then to the overall median. ``source`` records which was used.
    """
    latest_predictions = predictions.groupBy(*CAPTURE_KEY).agg(
        max_by("predicted", order).alias("_by_key")
    )
    variant_medians = aggregate_with_medians(
        predictions, ["model_id"], {"_by_variant": "predicted"}
    )
    overall_median = lit(table_median(predictions, "predicted")).cast("double")
    source = (
        when(isnotnull("_by_key"), "key")
        .when(isnotnull("_by_variant"), "variant_median")
        .otherwise("overall_median")
    )
    price = round_price(coalesce("_by_key", "_by_variant", overall_median))
    filled = (
        df.filter(isnull("price"))
        .transform(join_lookup, latest_predictions, CAPTURE_KEY)
        .transform(join_lookup, variant_medians, ["model_id"])
        .withColumns({"price": price, "source": source})
        .drop("_by_key", "_by_variant")
    )
    return (
        df.filter(isnotnull("price"))
        .withColumn("source", lit("given"))
        .unionByName(filled)
    )


def count_at_limit(price: Column) -> Column:
    """Return the ``n_at_limit`` aggregate, which counts estimates clamped to avoid bigint overflow."""
    return count_if(price == int(MAX_PRICE)).alias("n_at_limit")


def build_fill_audit(filled: DataFrame) -> DataFrame:
    """Count observed, missing, filled, still-null and clamped prices per day, plus a total row with a null date."""
    was_gap = col("was_filled")
    counts = filled.rollup("capture_date").agg(
        count("*").alias("n_rows"),
        count_if(~was_gap).alias("n_anchors"),
        count_if(was_gap).alias("n_gaps"),
        count_if(was_gap & isnotnull("price")).alias("n_filled"),
        count_if(isnull("price")).alias("n_still_null"),
        count_at_limit(when(was_gap, col("price"))),
    )
    return counts.orderBy(asc_nulls_last("capture_date"))
