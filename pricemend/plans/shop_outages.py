"""Reconstruct the daily prices lost during shop-level outages.

Each outage is handled independently: its history is the data before its start date (the cutoff), and its anchors
are the captures from all other shops. Outages with the same start date share both, so the cost scales with the
number of distinct start dates rather than the number of affected shops. A capture is an anchor for every outage
active on its date, but is shuffled and stored as a single row with an array of base prices.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from pricemend.functions.times import capture_date
from pricemend.operators import broad_factors, calibration, daily, fill, past
from pricemend.operators.reshape import union_all
from pricemend.operators.skew import join_lookup, filter_by_keys
from pricemend.schema import ENTITY_KEYS
from pricemend.session import run_concurrently
from pricemend.sources.csv_output import publish_report
from pricemend.sources.published import Table
from pricemend.sources.workspace import materialize

_SCOPE = ("cutoff", "capture_date")
_PRODUCT_KEY = ("model_id", "item_id")


def reconstruct_shop_outages(
    history: DataFrame, output_dir: str, min_days: int = daily.MIN_OUTAGE_DAYS
) -> DataFrame:
    """Estimate a price per outage day for each variant whose last pre-outage price came from the affected shop.

    The estimate is that last price, calibrated by how prices captured that day have changed since the outage began.
    No later data is used. Writes the ``rebuilt`` table, partitioned by day, and an ``audit`` report to ``output_dir``.
    """
    spark = history.sparkSession
    outages = daily.find_shop_outages(history, min_days).select(
        "shop_id", col("first_date").alias("cutoff"), "last_date"
    )
    outages = materialize(outages)
    cutoff_ranges = materialize(
        outages.groupBy("cutoff").agg(F.max("last_date").alias("last_date"))
    )
    cutoffs = sorted(row.cutoff for row in cutoff_ranges.collect())
    keys_if_priced = {
        name: when(isnotnull("price"), col(name)) for name in ("shop_id", "item_id")
    }
    masked_history = history.withColumns(keys_if_priced)
    variants, items, medians = run_concurrently(
        spark,
        lambda: materialize(
            past.get_latest_before_cutoffs(
                masked_history,
                "model_id",
                ["price", "cat_id", *keys_if_priced],
                cutoffs,
            )
        ),
        lambda: materialize(
            past.get_latest_before_cutoffs(history, "item_id", ["price"], cutoffs)
        ),
        lambda: materialize(past.compute_median_before_cutoffs(history, cutoffs)),
    )

    gap_columns = {
        "raw_price": col("price").cast("double"),
        "price": lit(None).cast("bigint"),
        "is_anchor": lit(False),
    }
    gaps = materialize(
        _explode_date_ranges(
            join_lookup(variants, outages, ["shop_id", "cutoff"], "inner")
        ).withColumns(gap_columns)
    )
    anchors = history.filter(isnotnull("price")).select(
        *ENTITY_KEYS.values(), "price", capture_date()
    )
    base_prices = materialize(_build_base_prices(anchors, variants, items, medians))
    cutoff_index = (
        array_position(lit(cutoffs[::-1]).cast("array<date>"), col("cutoff")).cast(
            "int"
        )
        - 1
    )
    factors = _fit_gap_factors(
        gaps,
        anchors,
        base_prices,
        _explode_date_ranges(cutoff_ranges.withColumn("place", cutoff_index)),
    )
    reconstructed = fill.fill_gaps(
        calibration.apply_factors(gaps, factors, _SCOPE)
    ).selectExpr(
        "shop_id",
        "model_id",
        "capture_date",
        "item_id",
        "cutoff AS first_date",
        "raw_price AS base_price",
        "factor_level",
        "factor",
        "price",
    )
    table = Table(spark, f"{output_dir}/rebuilt", "capture_date")
    table.replace(reconstructed)
    publish_report(
        fill.build_fill_audit(table.read().withColumn("was_filled", lit(True))),
        f"{output_dir}/audit",
    )
    return table.read()


def _build_base_prices(
    anchors: DataFrame, variants: DataFrame, items: DataFrame, medians: DataFrame
) -> DataFrame:
    """Build a ``bases`` array per variant and item, with one base price per cutoff, latest first.

    Each element is the variant's last price, falling back to the item's last price and then the global median.
    """
    global_medians = [
        row.median_price for row in medians.orderBy(desc("cutoff")).collect()
    ]
    base_prices = transform(
        lit(global_medians).cast("array<double>"),
        lambda median, index: coalesce(
            get("of_variant", index), get("of_item", index), median
        ),
    )
    return (
        anchors.select(*_PRODUCT_KEY)
        .distinct()
        .transform(
            join_lookup,
            past.collect_prices_by_cutoff(items, "item_id", "of_item"),
            ["item_id"],
        )
        .transform(
            join_lookup,
            past.collect_prices_by_cutoff(variants, "model_id", "of_variant"),
            ["model_id"],
        )
        .select(*_PRODUCT_KEY, base_prices.alias("bases"))
    )


def _fit_gap_factors(
    gaps: DataFrame, anchors: DataFrame, base_prices: DataFrame, scopes: DataFrame
) -> DataFrame:
    """Fit the calibration factors that apply to ``gaps``.

    ``scopes`` has one row per cutoff and outage day; its ``place`` column is the cutoff's index in the ``bases`` array.
    """
    active_cutoffs = sort_array(collect_list(struct("cutoff", "place"))).alias(
        "running"
    )
    # Small enough to broadcast: one row per calendar day.
    cutoffs_by_day = broadcast(
        materialize(scopes.groupBy("capture_date").agg(active_cutoffs))
    )
    slots = cutoffs_by_day.select(
        "capture_date", posexplode("running.cutoff").alias("slot", "cutoff")
    )

    def add_raw_prices(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, base_prices, _PRODUCT_KEY, "inner").join(
            cutoffs_by_day, "capture_date"
        )
        raw_prices = transform("running", lambda scope: get("bases", scope.place))
        return joined.select(*df.columns, raw_prices.alias("raw_prices"))

    def fit_narrow_level(level: str) -> DataFrame:
        matching_anchors = add_raw_prices(
            materialize(
                filter_by_keys(anchors, gaps, ["capture_date", ENTITY_KEYS[level]])
            )
        )
        exploded = (
            broad_factors.explode_predictions(matching_anchors)
            .drop("raw_prices")
            .join(slots, broad_factors.SCOPE)
        )
        return calibration.fit_factors_for(gaps, exploded, _SCOPE, [level])

    def fit_broad_levels() -> DataFrame:
        factors = broad_factors.fit_broad_factors(
            gaps.join(slots, list(_SCOPE)), add_raw_prices(anchors)
        )
        return factors.join(slots, broad_factors.SCOPE).drop("slot")

    narrow_level_tasks = [
        partial(fit_narrow_level, level)
        for level in calibration.FACTOR_LEVELS
        if level not in broad_factors.LEVEL_KEYS
    ]
    return materialize(
        union_all(
            run_concurrently(gaps.sparkSession, fit_broad_levels, *narrow_level_tasks)
        )
    )


def _explode_date_ranges(date_ranges: DataFrame) -> DataFrame:
    return date_ranges.withColumn(
        "capture_date", explode(sequence("cutoff", "last_date"))
    ).drop("last_date")
