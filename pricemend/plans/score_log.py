"""Post-processing jobs for previously scored captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull

from pricemend.functions.prices import price_from_score, round_price
from pricemend.operators import calibration, fill, metrics
from pricemend.operators.cleaning import add_capture_date
from pricemend.operators.reshape import union_all
from pricemend.schema import CAPTURE_KEY, TIERS
from pricemend.session import run_for_each
from pricemend.sources import csv_output
from pricemend.sources.published import Table, new_version
from pricemend.sources.workspace import materialize


def calibrate_tiers(scored: DataFrame) -> DataFrame:
    """Calibrate both tiers' predictions using anchors from the same day and tier."""
    return calibration.calibrate(
        calibration.unpivot_tier_predictions(scored), calibration.PER_DAY_AND_TIER
    )


def fill_prices(scored: DataFrame, output_dir: str) -> DataFrame:
    """Fill null prices with the product tier's raw predictions and publish the result with an audit report."""
    predictions = scored.filter(
        isnull("price") & isnotnull("product_score")
    ).withColumn("predicted", price_from_score(col("product_score")))
    captures = scored.select("score_id", *CAPTURE_KEY, "price")
    table = Table(scored.sparkSession, f"{output_dir}/completed")
    table.replace(fill.fill_by_key(captures, predictions, order="score_id"))
    flagged = add_capture_date(table.read()).withColumn(
        "was_filled", col("source") != "given"
    )
    csv_output.publish_report(fill.build_fill_audit(flagged), f"{output_dir}/audit")
    return table.read()


def export_predictions(scored: DataFrame, output_dir: str) -> DataFrame:
    """Publish each tier's calibrated prices for the unpriced rows as CSV, and read them back.

    Also writes an ``audit`` report with each tier's row count and the number of prices clamped to the bigint limit.
    """
    spark = scored.sparkSession
    gaps = calibrate_tiers(scored).filter(isnull("price"))
    prices = materialize(
        gaps.select(
            "tier",
            "shop_id",
            "item_id",
            "model_id",
            "capture_date",
            round_price(col("calibrated_price")).alias("price"),
        )
    )
    with new_version(spark, output_dir) as staging:

        def export_tier(tier: str) -> DataFrame:
            csv_output.write_tier_predictions(
                prices.filter(col("tier") == tier), staging.folder, tier
            )
            return csv_output.read_tier_predictions(spark, staging.folder, tier)

        exported = run_for_each(spark, TIERS, export_tier)
        audit = prices.groupBy("tier").agg(
            count("*").alias("n_rows"), fill.count_at_limit(col("price"))
        )
        csv_output.write_report(audit.orderBy("tier"), f"{staging.folder}/audit")
    return union_all(exported.values())


def publish_comparison(scored: DataFrame, output_dir: str) -> DataFrame:
    """Publish both tiers' errors before and after calibration as one CSV file, and read it back."""
    predictions = metrics.unpivot_corrections(calibrate_tiers(scored))
    errors = metrics.summarize_errors(predictions, ["tier", "correction"], "predicted")
    with new_version(scored.sparkSession, output_dir) as staging:
        csv_output.write_comparison(
            metrics.build_comparison_table(errors), staging.folder
        )
    return csv_output.read_comparison(scored.sparkSession, staging.folder)
