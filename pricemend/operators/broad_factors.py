"""Fit category and global calibration factors for anchors that have many predictions each.

An anchor's predictions are stored in the array ``raw_prices``, and each index (``slot``) is calibrated separately
per day. Nearly every anchor contributes at these two levels, so one row per prediction would be many times the input
size. The exploded rows exist only within a task: one pass builds a histogram of their ratios, and a second examines
only the median buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    log1p,
    map_from_entries,
    posexplode,
    sequence,
    signum,
    struct,
    transform,
    when,
)

from pricemend.operators.calibration import (
    add_anchor_ratios,
    explode_factor_levels,
    has_enough_anchors,
)
from pricemend.operators.past import filter_median_buckets
from pricemend.operators.reshape import stack, union_all
from pricemend.operators.skew import join_lookup, filter_by_keys
from pricemend.sources.workspace import materialize

SCOPE = ["capture_date", "slot"]
# Anchor grouping keys for each level.
LEVEL_KEYS = {"category": ["capture_date", "cat_id"], "global": ["capture_date"]}

_GROUP_KEYS = [*SCOPE, "factor_level", "entity_id"]
_SMALL_CHANGE, _BUCKETS_PER_LOG_UNIT = 0.01, 4
# About 30 MB.
_MAX_BROADCAST_SPANS = 1_000_000


def explode_predictions(anchors: DataFrame) -> DataFrame:
    """Explode ``raw_prices`` into one row per anchor and ``slot``, with the value in ``raw_price``."""
    return anchors.select("*", posexplode("raw_prices").alias("slot", "raw_price"))


def fit_broad_factors(df: DataFrame, anchors: DataFrame) -> DataFrame:
    """Fit the exact category and global factors that ``df`` can use; ``df`` needs a ``slot`` (see ``explode_predictions``)."""
    # Rebalance by category: a task with fewer categories emits fewer buckets.
    anchors = materialize(
        anchors.select("capture_date", "cat_id", "price", "raw_prices").hint(
            "rebalance", "cat_id"
        )
    )
    spans = materialize(_find_median_spans(df, anchors))
    unresolved_spans = spans.filter(isnull("factor"))
    factors = union_all(
        [
            spans.filter(isnotnull("factor")),
            *(
                _find_median_factors(anchors, unresolved_spans, level)
                for level in LEVEL_KEYS
            ),
        ]
    )
    return factors.select(*_GROUP_KEYS, col("n").alias("n_anchors"), "factor")


def _compute_ratios(anchors: DataFrame) -> DataFrame:
    return add_anchor_ratios(explode_predictions(anchors)).withColumnRenamed(
        "ratio", "value"
    )


def _find_median_spans(df: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find the bucket span containing the median of each group of ``n`` ratios, and its ``factor`` if already determined."""
    # Buckets widen with distance from 1. Unchanged prices get their own bucket, so they need no second pass.
    change = col("value") - 1
    bucket = (
        signum(change)
        * ceil(log1p(F.abs(change) / _SMALL_CHANGE) * _BUCKETS_PER_LOG_UNIT)
    ).alias("bucket")
    counts = _compute_ratios(anchors).groupBy(*SCOPE, "cat_id", bucket)
    counts = counts.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("count"),
    )
    counts_by_level = stack(
        counts,
        "factor_level",
        "entity_id",
        {"category": "cat_id", "global": lit(0).cast("bigint")},
    )
    bound_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    histogram = counts_by_level.groupBy(*_GROUP_KEYS, "bucket").agg(
        *bound_aggs, F.sum("count").alias("count")
    )

    group_stats = {
        "n": F.sum("count").over(Window.partitionBy(*_GROUP_KEYS)),
        "start": lit(0),
    }
    median_buckets = filter_median_buckets(
        histogram.withColumns(group_stats), _GROUP_KEYS, "bucket"
    )
    factor = when(bool_and(col("low") == col("high")), avg("low")).alias("factor")
    spans = median_buckets.groupBy(*_GROUP_KEYS, "n").agg(
        *bound_aggs, F.min("start").alias("start"), factor
    )
    return filter_by_keys(
        spans.filter(isnotnull("entity_id") & has_enough_anchors(col("n"))),
        explode_factor_levels(df),
        _GROUP_KEYS,
    )


def _find_median_factors(anchors: DataFrame, spans: DataFrame, level: str) -> DataFrame:
    """Compute the median ``factor`` of each group at ``level`` from the distinct ratios within its span."""
    keys = LEVEL_KEYS[level]
    spans = spans.filter(col("factor_level") == level).withColumn(
        "cat_id", col("entity_id")
    )
    bounds_map = map_from_entries(
        collect_list(struct("slot", struct("low", "high")))
    ).alias("by_slot")
    bounds_array = transform(
        sequence(lit(0), "last_slot"), lambda slot: col("by_slot")[slot]
    ).alias("bounds")
    bounds = (
        spans.groupBy(*keys)
        .agg(bounds_map, F.max("slot").alias("last_slot"))
        .select(*keys, bounds_array)
    )
    if spans.count() <= _MAX_BROADCAST_SPANS:
        bounds = broadcast(bounds)
    slot_bounds = get("bounds", col("slot"))
    ratios_in_span = _compute_ratios(
        join_lookup(anchors, bounds, keys, "inner")
    ).filter(col("value").between(slot_bounds.low, slot_bounds.high))
    value_counts = join_lookup(
        ratios_in_span.groupBy(*keys, "slot", "value").count(),
        spans.drop("low", "high"),
        [*keys, "slot"],
    )
    return (
        filter_median_buckets(value_counts, _GROUP_KEYS, "value")
        .groupBy(*_GROUP_KEYS, "n")
        .agg(avg("value").alias("factor"))
    )
