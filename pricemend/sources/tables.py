"""Readers for the input tables, each a Parquet file or folder at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemend.sources import files


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price history: one row per variant capture, keyed by ``row_id``."""
    return _read_table(spark, data_dir, "price_history")


def get_table_fingerprint(spark: SparkSession, data_dir: str, table_name: str) -> tuple:
    """Return a fingerprint of the table's file paths, size and mtime, which changes on every write."""
    paths = sorted(_read_table(spark, data_dir, table_name).inputFiles())
    return (
        *paths,
        *files.get_size_and_mtime(spark, f"{data_dir}/{table_name}.parquet"),
    )


def outage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captures scheduled during an outage. Anchors have a price; gaps do not."""
    return _read_table(spark, data_dir, "outage_rows")


def capture_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawler messages, one row per delivery. Rows with the same ``message_id`` are duplicates."""
    return _read_table(spark, data_dir, "capture_feed")


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read captures with both tiers' raw predictions of ln(1 + price), keyed by ``score_id``."""
    return _read_table(spark, data_dir, "score_log")


def history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived history exports, one row per line: ``file_id``, ``line_no``, ``line_text``."""
    return _read_table(spark, data_dir, "history_csv")


def outage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived outage exports, which have the same schema as ``history_csv``."""
    return _read_table(spark, data_dir, "outage_csv")
