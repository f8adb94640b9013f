"""Data profiling and data quality checks for the assumptions the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from pricemend.functions.aggregates import RECENCY_ORDER
from pricemend.functions.times import capture_date
from pricemend.operators.quantiles import table_values_at
from pricemend.operators.reshape import stack, union_all
from pricemend.schema import CAPTURE_COLUMNS, CAPTURE_KEY, CAPTURE_TYPES, ENTITY_KEYS
from pricemend.sources.workspace import create_local_df

# Each rule is a (child, parent) column pair in which every child must have a single parent.
HIERARCHY_RULES = {
    "variant_item": ("model_id", "item_id"),
    "variant_category": ("model_id", "cat_id"),
    "item_shop": ("item_id", "shop_id"),
}

DRIFT_FEATURES = (
    "price",
    "show_discount",
    "review_rating",
    "total_rating_count",
    "shop_rating",
    "shop_response_rate",
    "shop_follower_count",
)
DRIFT_BINS = 10
NULL_BIN = -1


def profile_dates(history: DataFrame) -> DataFrame:
    """Return one row with the min and max capture dates, the distinct date count and the row count."""
    daily_counts = history.groupBy(capture_date()).count()
    return daily_counts.agg(
        F.min("capture_date").alias("min_date"),
        F.max("capture_date").alias("max_date"),
        F.count("*").alias("n_unique_dates"),
        coalesce(F.sum("count"), lit(0)).alias("total_rows"),
    )


def daily_coverage(history: DataFrame) -> DataFrame:
    """Compute coverage counts for every day in the history's date range, including days with no captures."""
    hour_bitmask = expr("bit_or(shiftleft(1, hour(captured_at)))")
    daily_counts = history.groupBy(capture_date()).agg(
        F.count("*").alias("n_rows"),
        F.count("price").alias("n_priced"),
        count_distinct("model_id").alias("n_variants"),
        count_distinct("shop_id").alias("n_shops"),
        bit_count(hour_bitmask).alias("n_hours"),
    )
    first_seen_dates = history.groupBy("model_id").agg(
        F.min(capture_date()).alias("capture_date")
    )
    new_variant_counts = first_seen_dates.groupBy("capture_date").agg(
        F.count("*").alias("n_new_variants")
    )
    date_range = history.agg(
        sequence(F.min(capture_date()), F.max(capture_date())).alias("days")
    )
    count_cols = [
        "n_rows",
        "n_priced",
        "n_variants",
        "n_shops",
        "n_new_variants",
        "n_hours",
    ]
    return (
        date_range.select(explode("days").alias("capture_date"))
        .join(daily_counts, "capture_date", "left")
        .join(new_variant_counts, "capture_date", "left")
        .select("capture_date", *count_cols)
        .fillna(0)
    )


def profile_columns(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every capture column in each named DataFrame."""
    combined = union_all(
        df.select(lit(name).alias("frame"), *CAPTURE_COLUMNS)
        for name, df in dfs.items()
    )

    def profile_columns_of_type(data_type: str) -> DataFrame:
        columns = [name for name in CAPTURE_COLUMNS if CAPTURE_TYPES[name] == data_type]
        unpivoted = combined.unpivot("frame", columns, "column_name", "value")
        value_counts = unpivoted.groupBy("frame", "column_name", "value").count()
        return value_counts.groupBy("frame", "column_name").agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(isnull("value"), col("count"))).alias("n_null"),
            F.count("value").alias("n_distinct"),
        )

    all_columns = create_local_df(
        combined.sparkSession,
        [(name, column) for name in dfs for column in CAPTURE_COLUMNS],
        "frame string, column_name string",
    )
    profiles = union_all(
        map(profile_columns_of_type, sorted(set(CAPTURE_TYPES.values())))
    )
    return (
        all_columns.join(profiles, ["frame", "column_name"], "left")
        .fillna(0)
        .withColumn("null_share", try_divide("n_null", "n_rows"))
    )


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Return duplicate capture keys with price statistics and the last row, which deduplication keeps."""
    key_stats = history.groupBy(*CAPTURE_KEY).agg(
        F.count("*").alias("n_rows"),
        count_distinct("price").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("row_id").alias("kept_row_id"),
        max_by("price", "row_id").alias("kept_price"),
    )
    return key_stats.filter(col("n_rows") > 1)


def find_hierarchy_conflicts(history: DataFrame) -> DataFrame:
    """Return the variants and items that appear under more than one parent."""
    listings = history.groupBy(*ENTITY_KEYS.values()).agg(
        F.count("*").alias("n_rows"), F.max(struct(*RECENCY_ORDER)).alias("seen")
    )
    links_by_rule = {
        rule: struct(col(child).alias("entity_id"), col(parent).alias("parent_id"))
        for rule, (child, parent) in HIERARCHY_RULES.items()
    }
    links = (
        stack(listings, "rule", "link", links_by_rule)
        .filter(isnotnull("link.parent_id"))
        .groupBy("rule", "link.entity_id", "link.parent_id")
        .agg(F.sum("n_rows").alias("n_rows"), F.max("seen").alias("seen"))
    )
    entities = links.groupBy("rule", "entity_id").agg(
        F.count("*").alias("n_parents"),
        max_by("parent_id", "seen").alias("latest_parent_id"),
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - max_by("n_rows", "seen")).alias("n_other_rows"),
    )
    return entities.filter(col("n_parents") > 1)


def feature_drift(
    history: DataFrame,
    feed: DataFrame,
    features: Sequence[str] = DRIFT_FEATURES,
    n_bins: int = DRIFT_BINS,
) -> DataFrame:
    """Compare feature distributions in the history and the feed, using quantile bins from the history."""

    def get_edge_positions(count: int) -> list[int]:
        return [(count * edge - 1) // n_bins for edge in range(1, n_bins)]

    bin_edges = table_values_at(history, features, get_edge_positions)

    def assign_bin(feature: str) -> Column:
        edge_count_sql = "".join(
            f" + int({feature} > {edge}D)" for edge in bin_edges.get(feature, [])
        )
        return expr(f"if({feature} IS NULL, {NULL_BIN}, 0{edge_count_sql})")

    combined = union_all(
        df.select(lit(in_history).alias("in_history"), *features)
        for df, in_history in ((history, True), (feed, False))
    )
    bin_counts = (
        stack(
            combined,
            "feature",
            "bin_no",
            {feature: assign_bin(feature) for feature in features},
        )
        .groupBy("feature", "bin_no")
        .agg(
            count_if("in_history").alias("n_history"),
            count_if(~col("in_history")).alias("n_feed"),
        )
    )
    feature_window = Window.partitionBy("feature")
    return bin_counts.withColumns(
        {
            "history_share": try_divide(
                "n_history", F.sum("n_history").over(feature_window)
            ),
            "feed_share": try_divide("n_feed", F.sum("n_feed").over(feature_window)),
        }
    )
