"""Single-pass approximate aggregations with bounded error, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
)

from pricemend.functions.times import capture_date
from pricemend.operators.reshape import by_entity, stack

# The relative rank error of a quantile is at most 1/accuracy.
PERCENTILE_ACCURACY = 5_000
MEDIAN_ACCURACY = 500
# 2**14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def approx_percentiles(
    df: DataFrame, groups: DataFrame, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``percentile``, ``n_values`` and ``estimate`` for each row of ``groups``, including empty groups."""
    keys = groups.columns
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = df.groupBy(*keys).agg(
        count(column).alias("n_values"),
        percentile_approx(column, fractions, PERCENTILE_ACCURACY).alias("estimates"),
    )
    exploded_percentiles = posexplode(lit(list(percentiles))).alias(
        "place", "percentile"
    )
    return (
        groups.join(summaries, keys, "left")
        .select("*", exploded_percentiles)
        .select(
            *keys,
            "percentile",
            coalesce("n_values", lit(0)).alias("n_values"),
            get("estimates", "place").cast("double").alias("estimate"),
        )
    )


def approx_entity_medians(history: DataFrame) -> DataFrame:
    """Compute the price count and approximate median price per variant, item, shop and category."""
    grouped = by_entity(history.filter(isnotnull("price"))).groupBy(
        "entity_level", "entity_id"
    )
    return grouped.agg(
        count("*").alias("price_count"),
        percentile_approx("price", 0.5, MEDIAN_ACCURACY)
        .cast("double")
        .alias("median_estimate"),
    )


def daily_variant_sketches(history: DataFrame) -> DataFrame:
    """Build daily row counts and HyperLogLog sketches of variants at shop, category and market level."""
    partial_sketches = history.groupBy(capture_date(), "shop_id", "cat_id").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("model_id", SKETCH_BITS).alias("variants"),
    )
    levels = {"shop": "shop_id", "category": "cat_id", "market": lit(0).cast("bigint")}
    return (
        stack(partial_sketches, "entity_level", "entity_id", levels)
        .filter(isnotnull("entity_id"))
        .groupBy("capture_date", "entity_level", "entity_id")
        .agg(
            F.sum("n_rows").alias("n_rows"), hll_union_agg("variants").alias("variants")
        )
    )


def estimate_variant_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct variant counts by merging ``daily_variant_sketches`` over any date range."""
    return sketches.groupBy("entity_level", "entity_id").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("variants")).alias("variant_estimate"),
    )
