"""Price history statistics by variant, item, shop, category and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemend.operators import attributes, brands, cleaning, clipping, entity_stats
from pricemend.plans import state
from pricemend.queries.preparation import CLEAN_HISTORY_SQL
from pricemend.queries.sql_parts import (
    PRICE_STDDEV_SQL,
    format_each,
    last_non_null_sql,
    log1p_sql,
)
from pricemend.schema import ATTRIBUTE_COLUMNS
from pricemend.sources import tables
from pricemend.sources.workspace import new_shared_path


def variant_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price summary statistics, volatility and the last known price per variant."""
    metrics = ("count", "mean", "std", "median", "min", "max", "last", "cv")
    stats = entity_stats.variant_stats(tables.price_history(spark, data_dir))
    return stats.select("model_id", *(f"model_price_{metric}" for metric in metrics))


VARIANT_PRICE_STATS_SQL = f"""
SELECT model_id, count(price) AS model_price_count, avg(price) AS model_price_mean,
       {PRICE_STDDEV_SQL} AS model_price_std, median(price) AS model_price_median,
       min(price) AS model_price_min, max(price) AS model_price_max,
       {last_non_null_sql("price")} AS model_price_last,
       coalesce(model_price_std / nullif(model_price_mean, 0), 0) AS model_price_cv
FROM price_history
GROUP BY model_id
"""


def variant_price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's price trend as the slope of its log price per day."""
    return entity_stats.variant_momentum(tables.price_history(spark, data_dir))


VARIANT_PRICE_MOMENTUM_SQL = f"""
SELECT model_id, count(y) AS n_points,
       CASE WHEN count(y) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN regr_slope(y, x) ELSE 0 END AS model_price_momentum
FROM (
    SELECT model_id, {log1p_sql("price")} AS y,
           CASE WHEN price >= 0 THEN
               (epoch_us(captured_at) - min(epoch_us(captured_at)) OVER (PARTITION BY model_id))
               / 86400e6 END AS x
    FROM price_history
)
GROUP BY model_id
"""


def item_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price summary statistics and the last known price per item, across its variants."""
    metrics = ("count", "mean", "std", "median", "last")
    stats = entity_stats.item_stats(tables.price_history(spark, data_dir))
    return stats.select("item_id", *(f"item_price_{metric}" for metric in metrics))


ITEM_PRICE_STATS_SQL = f"""
SELECT item_id, count(price) AS item_price_count, avg(price) AS item_price_mean,
       {PRICE_STDDEV_SQL} AS item_price_std, median(price) AS item_price_median,
       {last_non_null_sql("price")} AS item_price_last
FROM price_history
GROUP BY item_id
"""


def shop_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price mean, standard deviation and distinct variant count per shop."""
    history = tables.price_history(spark, data_dir)
    return entity_stats.shop_stats(
        entity_stats.summarize_listings(history, ["shop_id", "model_id"])
    )


SHOP_PRICE_STATS_SQL = f"""
SELECT shop_id, avg(price) AS shop_avg_price, {PRICE_STDDEV_SQL} AS shop_price_std,
       count(DISTINCT model_id) AS shop_product_count
FROM price_history
GROUP BY shop_id
"""


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price mean and standard deviation per category."""
    history = tables.price_history(spark, data_dir)
    return entity_stats.category_stats(
        entity_stats.summarize_listings(history, ["cat_id"])
    )


CATEGORY_PRICE_STATS_SQL = f"""
SELECT cat_id, avg(price) AS cat_avg_price, {PRICE_STDDEV_SQL} AS cat_price_std
FROM price_history WHERE cat_id IS NOT NULL
GROUP BY cat_id
"""


def shop_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price mean, standard deviation and count per shop and category."""
    history = tables.price_history(spark, data_dir)
    return entity_stats.shop_category_stats(
        entity_stats.summarize_listings(history, ["shop_id", "cat_id"])
    )


SHOP_CATEGORY_STATS_SQL = f"""
SELECT shop_id, cat_id, avg(price) AS shop_cat_avg_price, {PRICE_STDDEV_SQL} AS shop_cat_price_std,
       count(price) AS shop_cat_count
FROM price_history WHERE cat_id IS NOT NULL
GROUP BY shop_id, cat_id
"""


def latest_variant_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each cleaned attribute per variant."""
    return attributes.get_latest_attributes(
        cleaning.clean(tables.price_history(spark, data_dir))
    )


LATEST_VARIANT_ATTRIBUTES_SQL = f"""
SELECT model_id, max(captured_at) AS last_captured_at,
       {format_each(last_non_null_sql("{0}") + " AS {0}", ATTRIBUTE_COLUMNS)}
FROM ({CLEAN_HISTORY_SQL})
GROUP BY model_id
"""


def brand_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand vocabulary with frequency and label encodings, grouping rare brands together."""
    return brands.fit_vocabulary(tables.price_history(spark, data_dir))


BRAND_VOCABULARY_SQL = """
SELECT CASE WHEN n >= 10 THEN brand ELSE 'rare' END AS brand_clean,
       CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_brands,
       sum(n) / sum(sum(n)) OVER () AS brand_freq,
       row_number() OVER (ORDER BY brand_clean) - 1 AS brand_encoded
FROM (SELECT coalesce(brand, 'unknown') AS brand, count(*) AS n FROM price_history GROUP BY 1)
GROUP BY brand_clean
"""


def most_volatile_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most volatile variants per category, whose reconstructed prices are least reliable."""
    return entity_stats.find_most_volatile_variants(
        tables.price_history(spark, data_dir)
    )


MOST_VOLATILE_VARIANTS_SQL = f"""
SELECT cat_id,
       CAST(row_number() OVER (PARTITION BY cat_id ORDER BY round(model_price_cv, 6) DESC, model_id)
            AS INTEGER) AS volatility_rank,
       model_id, model_price_count, model_price_cv
FROM (
    SELECT model_id, {last_non_null_sql("cat_id")} AS cat_id, count(price) AS model_price_count,
           stddev_samp(price) / avg(price) AS model_price_cv
    FROM price_history
    GROUP BY model_id
    HAVING count(price) >= 5 AND avg(price) > 0 AND count(DISTINCT price) > 1
)
WHERE cat_id IS NOT NULL
QUALIFY volatility_rank <= 15
"""


def clipped_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category price statistics after removing outliers by iterative three-sigma clipping."""
    return clipping.clipped_category_stats(tables.price_history(spark, data_dir))


_CLIPPING_PASSES = ", ".join(f"""kept_{iteration + 1} AS (
        SELECT cat_id, price, x, n_rows,
               n_rounds + CAST(bool_or(is_far) OVER (PARTITION BY cat_id) AS INTEGER) AS n_rounds
        FROM (
            SELECT *, abs(x - avg(x) OVER w) > 3 * coalesce(stddev_samp(x) OVER w, 0) + 1e-9 AS is_far
            FROM kept_{iteration} WINDOW w AS (PARTITION BY cat_id)
        )
        QUALIFY NOT is_far
    )""" for iteration in range(20))
CLIPPED_CATEGORY_STATS_SQL = f"""
WITH kept_0 AS (
    SELECT cat_id, price, {log1p_sql("price")} AS x, count(*) OVER (PARTITION BY cat_id) AS n_rows,
           0 AS n_rounds
    FROM price_history WHERE cat_id IS NOT NULL AND price > 0
), {_CLIPPING_PASSES}
SELECT cat_id, n_rows, count(*) AS n_kept, n_rounds, min(price) AS lowest_price,
       max(price) AS highest_price, avg(price) AS cat_avg_price, {PRICE_STDDEV_SQL} AS cat_price_std
FROM kept_20
GROUP BY cat_id, n_rows, n_rounds
"""


def publish_fitted_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fitted state required for scoring and return entity counts per table."""
    history = tables.price_history(spark, data_dir)
    return state.count_entities(
        state.publish_state(history, new_shared_path(spark, "fitted-state"))
    )


STATE_ENTITY_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS n_entities, {null_price_count_sql} AS n_without_price
    FROM ({table_sql})"""
    for table_name, table_sql, null_price_count_sql in (
        ("variant", VARIANT_PRICE_STATS_SQL, "count(*) - count(model_price_mean)"),
        ("item", ITEM_PRICE_STATS_SQL, "count(*) - count(item_price_mean)"),
        ("shop", SHOP_PRICE_STATS_SQL, "count(*) - count(shop_avg_price)"),
        ("category", CATEGORY_PRICE_STATS_SQL, "count(*) - count(cat_avg_price)"),
        (
            "shop_category",
            SHOP_CATEGORY_STATS_SQL,
            "count(*) - count(shop_cat_avg_price)",
        ),
        ("attributes", LATEST_VARIANT_ATTRIBUTES_SQL, "NULL"),
        ("brands", BRAND_VOCABULARY_SQL, "NULL"),
    )
)
