"""Queries for individual feature groups and full feature matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemend.operators import attributes, brands, cleaning, daily, features
from pricemend.operators.entity_stats import time_origin
from pricemend.operators.fitted_state import (
    OBSERVED_TABLES,
    STATISTICS_TABLES,
    FittedState,
)
from pricemend.operators.incremental import distinct_messages
from pricemend.plans import reconstruction, training
from pricemend.queries import preparation, statistics
from pricemend.queries.sql_parts import (
    CAPTURE_DATE_SQL,
    CAPTURE_KEY_SQL,
    DISTINCT_MESSAGES_SQL,
    format_each,
    log1p_sql,
)
from pricemend.schema import ATTRIBUTE_COLUMNS, CAPTURE_KEY, ENTITY_KEYS
from pricemend.sources import tables
from pricemend.sources.published import Table
from pricemend.sources.workspace import new_shared_path

_ENTITY_STAT_COLUMNS = """
    model_price_mean model_price_std model_price_median model_price_min model_price_max
    model_price_last model_price_count model_price_momentum model_price_cv
    item_price_mean item_price_std item_price_median item_price_last item_price_count
    shop_avg_price shop_price_std shop_product_count cat_avg_price cat_price_std
    shop_cat_avg_price shop_cat_price_std shop_cat_count price_vs_cat_ratio price_vs_shop_ratio
""".split()


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each capture's calendar features and days elapsed since the earliest capture."""
    history = tables.price_history(spark, data_dir).select("row_id", "captured_at")
    return features.add_temporal_features(history, time_origin(history)).drop(
        "captured_at"
    )


_TEMPORAL_COLUMNS = """
    CAST(isodow(captured_at) - 1 AS INTEGER) AS day_of_week,
    CAST(day(captured_at) AS INTEGER) AS day_of_month,
    CAST(month(captured_at) AS INTEGER) AS month,
    CAST(isodow(captured_at) >= 6 AS INTEGER) AS is_weekend,
    CAST(hour(captured_at) AS INTEGER) AS hour,
    (epoch_us(captured_at) - min(epoch_us(captured_at)) OVER ()) / 86400e6 AS days_since_start"""
TEMPORAL_FEATURES_SQL = f"SELECT row_id, {_TEMPORAL_COLUMNS} FROM price_history"


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount, promotion, shop engagement, price range and log-count features for each capture."""
    featurized = features.add_listing_features(tables.price_history(spark, data_dir))
    return featurized.select("row_id", *features.LISTING_FEATURES)


DISCOUNT_DEPTH_SQL = """
    CASE WHEN price_before_discount > 0 AND price IS NOT NULL
         THEN least(greatest((price_before_discount - price) / price_before_discount, 0), 1)
         ELSE 0 END"""
_LISTING_COLUMNS = f"""
    {DISCOUNT_DEPTH_SQL} AS discount_depth,
    CASE WHEN promotion_id > 0 THEN 1 ELSE 0 END AS has_promotion,
    {log1p_sql("shop_follower_count")} AS log_shop_follower_count,
    {log1p_sql("total_rating_count")} AS log_total_rating_count,
    {log1p_sql("cmt_count")} AS log_cmt_count,
    shop_rating * log_shop_follower_count AS shop_engagement_score,
    item_price_max - item_price_min AS item_price_range,
    CASE WHEN item_price_min > 0 THEN item_price_max / item_price_min ELSE 1 END
        AS item_price_range_ratio"""
LISTING_FEATURES_SQL = f"SELECT row_id, {_LISTING_COLUMNS} FROM price_history"


def attach_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed message with historical statistics at all five entity levels and relative price ratios."""
    state = FittedState.fit(
        tables.price_history(spark, data_dir), names=STATISTICS_TABLES
    )
    feed = tables.capture_feed(spark, data_dir).select(
        "message_id", *ENTITY_KEYS.values()
    )
    enriched = features.attach_statistics(distinct_messages(feed), state.tables)
    return enriched.select("message_id", *_ENTITY_STAT_COLUMNS)


_RELATIVE_PRICE_COLUMNS = """
    coalesce(model_price_mean / nullif(cat_avg_price, 0), 1) AS price_vs_cat_ratio,
    coalesce(model_price_mean / nullif(shop_avg_price, 0), 1) AS price_vs_shop_ratio"""
_STATISTICS_JOINS = f"""
    LEFT JOIN ({statistics.VARIANT_PRICE_STATS_SQL}) USING (model_id)
    LEFT JOIN ({statistics.VARIANT_PRICE_MOMENTUM_SQL}) USING (model_id)
    LEFT JOIN ({statistics.ITEM_PRICE_STATS_SQL}) USING (item_id)
    LEFT JOIN ({statistics.SHOP_PRICE_STATS_SQL}) USING (shop_id)
    LEFT JOIN ({statistics.CATEGORY_PRICE_STATS_SQL}) USING (cat_id)
    LEFT JOIN ({statistics.SHOP_CATEGORY_STATS_SQL}) USING (shop_id, cat_id)"""
ATTACH_ENTITY_STATS_SQL = f"""
SELECT message_id, {", ".join(_ENTITY_STAT_COLUMNS)}
FROM (SELECT *, {_RELATIVE_PRICE_COLUMNS} FROM {DISTINCT_MESSAGES_SQL} {_STATISTICS_JOINS})
"""


def backfill_gap_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each row to predict with the last known attributes of its variant."""
    latest_attributes = statistics.latest_variant_attributes(spark, data_dir)
    gaps = cleaning.extract_outage_gaps(tables.outage_rows(spark, data_dir))
    return attributes.backfill_attributes(
        gaps.select("row_id", *CAPTURE_KEY), latest_attributes
    )


BACKFILL_GAP_ATTRIBUTES_SQL = f"""
SELECT * REPLACE (coalesce(brand, 'unknown') AS brand)
FROM (
    SELECT row_id, {CAPTURE_KEY_SQL}, {format_each("known.{0}", ATTRIBUTE_COLUMNS)}
    FROM outage_rows LEFT JOIN ({statistics.LATEST_VARIANT_ATTRIBUTES_SQL}) known USING (model_id)
    WHERE price IS NULL
)
"""


def encode_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feed message's brand using the vocabulary fitted on the history; unseen brands map to ``rare``."""
    vocabulary = brands.fit_vocabulary(tables.price_history(spark, data_dir))
    messages = distinct_messages(
        tables.capture_feed(spark, data_dir).select("message_id", "brand")
    )
    return brands.encode(messages, vocabulary).drop("brand")


def _brand_encoding_sql(relation: str) -> str:
    return f"""
    SELECT pooled.*, coalesce(brand_freq, 0) AS brand_freq,
           coalesce(brand_encoded, 0) AS brand_encoded
    FROM (
        SELECT *, CASE WHEN coalesce(brand, 'unknown') IN (
                      SELECT coalesce(brand, 'unknown') FROM price_history
                      GROUP BY 1 HAVING count(*) >= 10
                  ) THEN coalesce(brand, 'unknown') ELSE 'rare' END AS brand_clean
        FROM {relation}
    ) pooled LEFT JOIN ({statistics.BRAND_VOCABULARY_SQL}) USING (brand_clean)"""


ENCODE_BRANDS_SQL = f"""
SELECT message_id, brand_clean, brand_freq, brand_encoded FROM ({_brand_encoding_sql(DISTINCT_MESSAGES_SQL)})
"""

# Selects all features for the "described" relation, using statistics from "price_history".
_FEATURE_SELECT_SQL = f"""
    {format_each("CAST({0} AS DOUBLE) AS {0}", features.FEATURES)}
    FROM (
        SELECT *, {_TEMPORAL_COLUMNS}, {_LISTING_COLUMNS}, {_RELATIVE_PRICE_COLUMNS}
        FROM ({_brand_encoding_sql("described")}) {_STATISTICS_JOINS}
    )"""


def training_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of the label and 57 features used to train both model tiers."""
    setup = training.prepare_training(tables.price_history(spark, data_dir))
    table = Table(spark, new_shared_path(spark, "training-matrix"))
    table.replace(setup.training_matrix().drop("is_early_stop"))
    return table.read()


TRAINING_FEATURE_MATRIX_SQL = f"""
WITH described AS (
    SELECT cleaned.* REPLACE (capped.capped_price AS price, capped.log_price AS log_price)
    FROM ({preparation.CLEAN_HISTORY_SQL}) cleaned
    JOIN ({preparation.CAP_PRICE_OUTLIERS_SQL}) capped USING (row_id)
    WHERE capture_date < (SELECT max({CAPTURE_DATE_SQL}) FROM price_history WHERE price IS NOT NULL)
)
SELECT * FROM (
    WITH price_history AS (SELECT * FROM described)
    SELECT row_id, log_price, {_FEATURE_SELECT_SQL} WHERE price IS NOT NULL
)
"""


def anchor_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 57 features for outage anchors from their own attributes and historical statistics."""
    state = FittedState.fit(
        tables.price_history(spark, data_dir), names=OBSERVED_TABLES
    )
    anchors = reconstruction.anchor_features(tables.outage_rows(spark, data_dir), state)
    return features.feature_matrix(anchors, "row_id", "price")


ANCHOR_FEATURE_MATRIX_SQL = f"""
WITH described AS ({preparation.CLEAN_ANCHORS_SQL})
SELECT row_id, price, {_FEATURE_SELECT_SQL}
"""


def gap_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 57 features for the rows to predict, which have only a timestamp and three IDs."""
    state = FittedState.fit(tables.price_history(spark, data_dir))
    gaps = reconstruction.gap_features(tables.outage_rows(spark, data_dir), state)
    return features.feature_matrix(gaps, "row_id")


GAP_FEATURE_MATRIX_SQL = f"""
WITH described AS (SELECT *, CAST(NULL AS BIGINT) AS price FROM ({BACKFILL_GAP_ATTRIBUTES_SQL}))
SELECT row_id, {_FEATURE_SELECT_SQL}
"""


def point_in_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each capture's entity statistics from prior days only, avoiding target leakage and look-ahead bias."""
    input_columns = ["captured_at", *ENTITY_KEYS.values(), "price"]
    history = tables.price_history(spark, data_dir).select("row_id", *input_columns)
    return daily.add_point_in_time_stats(history).drop(*input_columns, "capture_date")


_PRIOR_DAYS_WINDOW = f"ORDER BY {CAPTURE_DATE_SQL} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING"
POINT_IN_TIME_STATS_SQL = f"""
SELECT row_id, count(price) OVER variant AS model_price_count,
       avg(price) OVER variant AS model_price_mean,
       CASE WHEN min(price) OVER variant = max(price) OVER variant THEN 0
            ELSE stddev_samp(price) OVER variant END AS model_price_std,
       min(price) OVER variant AS model_price_min, max(price) OVER variant AS model_price_max,
       (max(stamped) OVER variant).price AS model_price_last,
       avg(price) OVER item AS item_price_mean, (max(stamped) OVER item).price AS item_price_last,
       avg(price) OVER (PARTITION BY shop_id {_PRIOR_DAYS_WINDOW}) AS shop_avg_price,
       CASE WHEN cat_id IS NOT NULL THEN avg(price) OVER (PARTITION BY cat_id {_PRIOR_DAYS_WINDOW}) END
           AS cat_avg_price
FROM (
    SELECT *, CASE WHEN price IS NOT NULL THEN struct_pack(captured_at, row_id, price) END AS stamped
    FROM price_history
)
WINDOW variant AS (PARTITION BY model_id {_PRIOR_DAYS_WINDOW}),
       item AS (PARTITION BY item_id {_PRIOR_DAYS_WINDOW})
"""
