"""Daily aggregations of a price history.

Captures are first aggregated to one row per entity and day. The size of each subsequent window is
therefore bounded by the number of days, regardless of how many captures an entity has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from pricemend.functions.aggregates import (
    RECENCY_ORDER,
    stddev_from_squared_deviations,
    latest_non_null,
    sum_squared_deviations,
)
from pricemend.functions.times import capture_date
from pricemend.operators.cleaning import add_capture_date
from pricemend.operators.quantiles import aggregate_with_medians
from pricemend.operators.skew import join_lookup
from pricemend.sources.workspace import materialize

MIN_INDEX_PAIRS = 2
MIN_OUTAGE_DAYS = 2


def _daily_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("capture_date")


def compute_daily_closes(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``n_captures`` and the latest priced row's price and ``extra_cols`` per variant and day."""
    latest_record = F.max(struct(*RECENCY_ORDER, "price", *extra_cols))
    return (
        history.filter(isnotnull("price"))
        .groupBy("model_id", capture_date())
        .agg(
            F.count("*").alias("n_captures"),
            *(
                latest_record.getField(name).alias(name)
                for name in ("price", *extra_cols)
            ),
        )
    )


def build_price_panel(history: DataFrame) -> DataFrame:
    """Return one price per variant and day, forward-filling the days between captures."""
    next_date = lead("capture_date").over(_daily_window("model_id"))
    max_age_days = coalesce(datediff(next_date, "capture_date") - 1, lit(0))
    return (
        compute_daily_closes(history)
        .withColumn("oldest_age", max_age_days)
        .withColumn("age_days", explode(sequence(lit(0), "oldest_age")))
        .select(
            "model_id",
            date_add("capture_date", "age_days").alias("capture_date"),
            "price",
            when(col("age_days") == 0, col("n_captures"))
            .otherwise(0)
            .alias("n_captures"),
            "age_days",
        )
    )


def compute_category_index(history: DataFrame) -> DataFrame:
    """Compute a chained price index per category from variants priced on consecutive days."""
    variant_window = _daily_window("model_id")
    price_changes = compute_daily_closes(
        history.filter(col("price") > 0), "cat_id"
    ).select(
        "cat_id",
        "capture_date",
        datediff("capture_date", lag("capture_date").over(variant_window)).alias(
            "days_apart"
        ),
        (col("price") / lag("price").over(variant_window)).alias("ratio"),
    )
    consecutive_pairs = materialize(
        price_changes.filter((col("days_apart") == 1) & isnotnull("cat_id"))
    )
    daily_ratios = aggregate_with_medians(
        consecutive_pairs,
        ["cat_id", "capture_date"],
        {"daily_ratio": "ratio"},
        F.count("*").alias("n_pairs"),
    )
    price_index = product("daily_ratio").over(_daily_window("cat_id")) * 100
    return daily_ratios.filter(col("n_pairs") >= MIN_INDEX_PAIRS).withColumn(
        "price_index", price_index
    )


def find_shop_outages(history: DataFrame, min_days: int = MIN_OUTAGE_DAYS) -> DataFrame:
    """Find the date ranges in which a shop has no prices and estimate the number of missed captures."""
    daily_counts = (
        history.filter(isnotnull("price"))
        .groupBy("shop_id", capture_date())
        .agg(
            F.count("*").alias("n_captures"),
            count_distinct("model_id").alias("n_variants"),
        )
    )
    next_date = lead("capture_date").over(_daily_window("shop_id"))
    n_days = datediff(next_date, "capture_date") - 1
    outages = daily_counts.select(
        "shop_id",
        date_add("capture_date", 1).alias("first_date"),
        date_sub(next_date, 1).alias("last_date"),
        n_days.alias("n_days"),
        col("n_variants").alias("n_variants_before"),
        (n_days * avg("n_captures").over(Window.partitionBy("shop_id"))).alias(
            "expected_captures"
        ),
    )
    return outages.filter(col("n_days") >= min_days)


def add_point_in_time_stats(history: DataFrame) -> DataFrame:
    """Add entity statistics computed only from days before each row's date, to avoid target leakage."""
    df = add_capture_date(history)
    last_item_price = last("last", ignorenulls=True).over(_prior_days_window("item_id"))
    stats_by_key = {
        "model_id": _variant_expanding_stats(df),
        "item_id": _daily_totals(
            df, "item_id", latest_non_null("price").alias("last")
        ).select(
            "item_id",
            "capture_date",
            _expanding_mean("item_id").alias("item_price_mean"),
            last_item_price.alias("item_price_last"),
        ),
        "shop_id": _daily_totals(df, "shop_id").select(
            "shop_id",
            "capture_date",
            _expanding_mean("shop_id").alias("shop_avg_price"),
        ),
        "cat_id": _daily_totals(df, "cat_id").select(
            "cat_id", "capture_date", _expanding_mean("cat_id").alias("cat_avg_price")
        ),
    }
    for key, stats_df in stats_by_key.items():
        df = join_lookup(df, stats_df, [key, "capture_date"])
    return df


def _prior_days_window(key: str) -> WindowSpec:
    return _daily_window(key).rowsBetween(Window.unboundedPreceding, -1)


def _daily_totals(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    grouped = df.filter(isnotnull(key)).groupBy(key, "capture_date")
    total = F.sum(col("price").cast("double"))
    return grouped.agg(F.count("price").alias("n"), total.alias("total"), *extra_aggs)


def _expanding_mean(key: str) -> Column:
    return try_divide(
        F.sum("total").over(_prior_days_window(key)),
        F.sum("n").over(_prior_days_window(key)),
    )


def _variant_expanding_stats(df: DataFrame) -> DataFrame:
    daily_stats = _daily_totals(
        df,
        "model_id",
        sum_squared_deviations("price").alias("spread"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        latest_non_null("price").alias("last"),
    )
    # Center on the variant's first closing price before summing squares. Without centering, a small
    # variance among large prices would be lost to floating-point rounding.
    reference_price = first("last", ignorenulls=True).over(_daily_window("model_id"))
    daily_stats = daily_stats.withColumn(
        "offset", try_divide("total", "n") - reference_price
    )

    prior_window = _prior_days_window("model_id")
    n, offset = col("n"), col("offset")
    count = coalesce(F.sum(n).over(prior_window), lit(0))
    low = F.min("low").over(prior_window)
    high = F.max("high").over(prior_window)
    sum_of_squares = F.sum(col("spread") + n * offset * offset).over(prior_window)
    squared_deviations = sum_of_squares - try_divide(
        F.sum(n * offset).over(prior_window) ** 2, count
    )
    return daily_stats.select(
        "model_id",
        "capture_date",
        count.alias("model_price_count"),
        _expanding_mean("model_id").alias("model_price_mean"),
        when(
            count > 0,
            stddev_from_squared_deviations(squared_deviations, count, low, high),
        ).alias("model_price_std"),
        low.alias("model_price_min"),
        high.alias("model_price_max"),
        last("last", ignorenulls=True).over(prior_window).alias("model_price_last"),
    )
