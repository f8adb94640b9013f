"""Point-in-time aggregates of the history, computed for multiple cutoff dates in shared passes.

Each *cutoff* covers all rows dated strictly before it. There is at most one cutoff per calendar day,
so the list is small enough to embed in the query plan as a literal.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    sort_array,
    struct,
)

from pricemend.functions.aggregates import latest_non_null
from pricemend.functions.times import capture_date
from pricemend.operators.quantiles import coarse_bucket
from pricemend.operators.skew import join_lookup
from pricemend.sources.workspace import materialize


def get_latest_before_cutoffs(
    history: DataFrame, key: str, columns: Sequence[str], cutoffs: Sequence[date]
) -> DataFrame:
    """Return the latest non-null values of ``columns`` per ``key`` before each ``cutoff``."""
    window = Window.partitionBy(key).orderBy("capture_date")
    daily = history.groupBy(key, capture_date()).agg(
        *(latest_non_null(name).alias(name) for name in columns)
    )
    forward_filled = {
        name: last(name, ignorenulls=True).over(window) for name in columns
    }
    daily = daily.withColumns(
        {**forward_filled, "next_day": lead("capture_date").over(window)}
    )
    matching_cutoffs = F.filter(
        _later_cutoffs(cutoffs),
        lambda cutoff: isnull("next_day") | (cutoff <= col("next_day")),
    )
    return daily.select(key, explode(matching_cutoffs).alias("cutoff"), *columns)


def collect_prices_by_cutoff(
    latest_prices: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Collect each key's prices from ``get_latest_before_cutoffs`` into an array, latest cutoff first.

    A key with a price before one cutoff has one before all later cutoffs, so only trailing entries can be missing.
    """
    newest_first = sort_array(collect_list(struct("cutoff", "price")), asc=False)
    return (
        latest_prices.filter(isnotnull("price"))
        .groupBy(key)
        .agg(newest_first["price"].alias(output_col))
    )


def compute_median_before_cutoffs(
    history: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute the exact ``median_price`` before each ``cutoff``, omitting cutoffs with no earlier price.

    Price counts are aggregated once per day. A coarse histogram locates the buckets containing each
    cutoff's median, and only the distinct prices in those buckets are sorted.
    """
    priced = history.filter(isnotnull("price")).select(
        capture_date(), col("price").cast("double").alias("value")
    )
    counts = materialize(
        priced.groupBy("capture_date", "value", coarse_bucket().alias("bucket")).count()
    )
    total = F.sum("count").alias("count")

    daily = (
        counts.groupBy("capture_date", "bucket")
        .agg(total)
        .withColumn("cutoff", explode(_later_cutoffs(cutoffs)))
    )
    root_span = {
        "n": F.sum("count").over(Window.partitionBy("cutoff")),
        "start": lit(0),
    }
    buckets = filter_median_buckets(
        daily.groupBy("cutoff", "bucket").agg(total).withColumns(root_span),
        ["cutoff"],
        "bucket",
    )
    candidates = join_lookup(
        counts, materialize(buckets.drop("count")), ["bucket"], "inner"
    ).filter("capture_date < cutoff")
    price_counts = candidates.groupBy("cutoff", "bucket", "n", "start", "value").agg(
        total
    )
    middle_values = filter_median_buckets(price_counts, ["cutoff", "bucket"], "value")
    return middle_values.groupBy("cutoff").agg(avg("value").alias("median_price"))


def filter_median_buckets(
    buckets: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the ``buckets`` containing a middle value. The input ``start`` must be the parent's offset."""
    end = col("start") + F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )
    return buckets.withColumn("start", end - col("count")).filter(
        "n BETWEEN 2 * start AND 2 * (start + count)"
    )


def _later_cutoffs(cutoffs: Sequence[date]) -> Column:
    return F.filter(
        lit(list(cutoffs)).cast("array<date>"),
        lambda cutoff: cutoff > col("capture_date"),
    )
