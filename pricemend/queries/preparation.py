"""Queries for data cleaning, outlier capping, splitting and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from pricemend.operators import cleaning, sampling
from pricemend.operators.reshape import union_all
from pricemend.queries.sql_parts import (
    CAPTURE_DATE_SQL,
    CAPTURE_KEY_SQL,
    format_each,
    log1p_sql,
)
from pricemend.schema import FLAG_COLUMNS
from pricemend.sources import tables


def cleaned_sql(relation: str, median_of: str | None = None) -> str:
    """Build SQL to clean ``relation``, imputing response rates with its median, or that of ``median_of`` if given."""
    flags = format_each("CASE WHEN {0} = 't' THEN 1 ELSE 0 END AS {0}", FLAG_COLUMNS)
    return f"""
    SELECT * EXCLUDE (stock, normal_stock) REPLACE (
               {flags},
               coalesce(brand, 'unknown') AS brand,
               coalesce(shop_response_rate,
                        (SELECT median(shop_response_rate) FROM {median_of or relation}))
                   AS shop_response_rate),
           {CAPTURE_DATE_SQL} AS capture_date, {log1p_sql("price")} AS log_price
    FROM {relation}"""


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with numeric flags, imputed brand and response rate, capture date and log price."""
    return cleaning.clean(tables.price_history(spark, data_dir))


CLEAN_HISTORY_SQL = cleaned_sql("price_history")


def cap_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip prices to the 1st and 99th percentiles so that outliers do not distort training."""
    history = tables.price_history(spark, data_dir)
    caps = cleaning.fit_caps(history)
    capped = cleaning.apply_caps(history.withColumn("original", col("price")), caps)
    return capped.select(
        "row_id",
        col("original").alias("price"),
        col("price").alias("capped_price"),
        "log_price",
        (~col("price").eqNullSafe(col("original"))).alias("was_capped"),
        lit(caps.lower).cast("double").alias("lower_cap"),
        lit(caps.upper).cast("double").alias("upper_cap"),
    )


CAP_PRICE_OUTLIERS_SQL = f"""
WITH bounded AS (
    SELECT row_id, price,
           (SELECT quantile_cont(price, 0.01) FROM price_history) AS lower_cap,
           (SELECT quantile_cont(price, 0.99) FROM price_history) AS upper_cap
    FROM price_history
)
SELECT row_id, price,
       CASE WHEN price IS NOT NULL THEN least(greatest(price, lower_cap), upper_cap) END
           AS capped_price,
       {log1p_sql("capped_price")} AS log_price,
       coalesce(price < lower_cap OR price > upper_cap, false) AS was_capped, lower_cap, upper_cap
FROM bounded
"""


def split_outage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split outage rows into cleaned anchors and key-only rows to predict, flagged by ``is_anchor``."""
    outage = tables.outage_rows(spark, data_dir)
    combined = union_all(
        [cleaning.extract_outage_anchors(outage), cleaning.extract_outage_gaps(outage)]
    )
    return combined.select(
        "row_id",
        isnotnull("price").alias("is_anchor"),
        *combined.drop("row_id").columns,
    )


CLEAN_ANCHORS_SQL = cleaned_sql("(SELECT * FROM outage_rows WHERE price IS NOT NULL)")
SPLIT_OUTAGE_ROWS_SQL = f"""
SELECT row_id, true AS is_anchor, * EXCLUDE (row_id) FROM ({CLEAN_ANCHORS_SQL})
UNION ALL BY NAME
SELECT row_id, false AS is_anchor, {CAPTURE_KEY_SQL}, {CAPTURE_DATE_SQL} AS capture_date FROM outage_rows WHERE price IS NULL
"""


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each priced row to the training, early-stopping, holdout or anchor set."""
    history = cleaning.add_capture_date(tables.price_history(spark, data_dir))
    splits = sampling.assign_splits(history)
    return splits.select(
        "row_id", "capture_date", "split", "is_anchor", "is_early_stop"
    )


def sample_daily_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 100 priced captures per day to use as anchors in backtests."""
    history = cleaning.add_capture_date(tables.price_history(spark, data_dir))
    sampled = sampling.sample_per_day(history.filter(isnotnull("price")))
    return sampled.select("capture_date", "draw_no", "row_id", "model_id", "price")
