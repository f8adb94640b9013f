"""Single-pass, sketch-based estimates with bounded error."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from pricemend.operators import metrics, sketches
from pricemend.plans.score_log import calibrate_tiers
from pricemend.schema import TIERS
from pricemend.sources import tables
from pricemend.sources.published import Table
from pricemend.sources.workspace import create_local_df, new_shared_path


def approx_cleaning_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price caps and the median response rate, with at most 0.1% rank error."""
    columns = ["price", "shop_response_rate"]
    values = tables.price_history(spark, data_dir).unpivot(
        [], columns, "column_name", "value"
    )
    groups = create_local_df(spark, product(columns), "column_name string")
    return sketches.approx_percentiles(values, groups, "value", [1, 50, 99])


def approx_entity_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price of every variant, item, shop and category, with at most 1% rank error."""
    return sketches.approx_entity_medians(tables.price_history(spark, data_dir))


def approx_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct variant counts per shop, per category and overall, using only stored daily sketches."""
    sketch_table = Table(spark, new_shared_path(spark, "variant-sketches"))
    sketch_table.replace(
        sketches.daily_variant_sketches(tables.price_history(spark, data_dir))
    )
    return sketches.estimate_variant_counts(sketch_table.read())


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error of each tier before and after calibration."""
    priced = tables.score_log(spark, data_dir).filter("price IS NOT NULL")
    predictions = metrics.unpivot_corrections(calibrate_tiers(priced))
    errors = predictions.withColumn("abs_error", metrics.absolute_error("predicted"))
    groups = create_local_df(
        spark, product(TIERS, metrics.CORRECTIONS), "tier string, correction string"
    )
    estimates = sketches.approx_percentiles(errors, groups, "abs_error", [50, 90, 99])
    return estimates.withColumnsRenamed(
        {"n_values": "n_rows", "estimate": "abs_error_estimate"}
    )
