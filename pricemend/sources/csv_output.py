"""CSV readers and writers for reports and downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pricemend.schema import EXPORT_NAMES
from pricemend.sources.published import new_version

# Use standard quoting and preserve whitespace and microseconds so values survive a round trip.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Headers for the per-tier prediction files and the comparison file.
PREDICTION_HEADER = {
    **{name: EXPORT_NAMES[name] for name in ("shop_id", "item_id", "model_id")},
    "capture_date": "date",
    "price": "price",
}
_PREDICTION_SCHEMA = (
    "shopId bigint, itemId bigint, modelId bigint, date date, price bigint"
)
_COMPARISON_HEADER = {
    "approach": "Approach",
    "mae": "MAE",
    "rmse": "RMSE",
    "mape_pct": "MAPE (%)",
    "median_ae": "Median AE",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files to a new directory, preserving any sort order across parts."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing if a header or value does not match ``schema``."""
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema="false", mode="FAILFAST")
    return reader.schema(schema).csv(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a small summary, such as one row per day or category, as a single CSV file."""
    write_csv(df.coalesce(1), path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_report`` as string columns for display."""
    return spark.read.options(**_CSV_OPTIONS).csv(path)


def publish_report(df: DataFrame, root: str) -> None:
    """Publish a report as the next version of the output at ``root``."""
    with new_version(df.sparkSession, root) as draft:
        write_report(df, draft.folder)


def write_comparison(comparison: DataFrame, path: str) -> None:
    """Write the comparison of approaches as a single CSV file with display column names."""
    write_report(
        comparison.select(*_COMPARISON_HEADER).toDF(*_COMPARISON_HEADER.values()), path
    )


def read_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_comparison``."""
    schema = "Approach string, MAE bigint, RMSE bigint, `MAPE (%)` double, `Median AE` bigint"
    return read_csv(spark, path, schema).toDF(*_COMPARISON_HEADER)


def write_tier_predictions(predictions: DataFrame, path: str, tier: str) -> None:
    """Write shop, item, variant, date and price of one tier to ``<path>/predictions_<tier>``."""
    df = predictions.select(*PREDICTION_HEADER).toDF(*PREDICTION_HEADER.values())
    write_csv(df, f"{path}/predictions_{tier}")


def read_tier_predictions(spark: SparkSession, path: str, tier: str) -> DataFrame:
    """Read the output of ``write_tier_predictions``, adding the tier as the first column."""
    df = read_csv(spark, f"{path}/predictions_{tier}", _PREDICTION_SCHEMA)
    return df.toDF(*PREDICTION_HEADER).select(lit(tier).alias("tier"), "*")
