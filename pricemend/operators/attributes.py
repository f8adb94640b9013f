"""Backfill rows that contain only IDs with their variant's latest known attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from pricemend.functions.aggregates import RECENCY_ORDER, with_sort_key
from pricemend.operators.cleaning import fill_brand
from pricemend.operators.skew import join_lookup
from pricemend.schema import ATTRIBUTE_COLUMNS, get_existing_columns


def get_latest_with_timestamps(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str] = RECENCY_ORDER
) -> DataFrame:
    """Return, per variant, ``last_captured_at`` and each column's latest non-null value with its timestamp.

    Among a variant's rows with the same null pattern, only the latest can affect the result. Deduplicating
    on that pattern first costs one comparison per row instead of one per row and column.
    """
    bitmask_terms = "".join(
        f" + if({name} IS NULL, 0, {2**bit})" for bit, name in enumerate(columns)
    )
    recency_window = Window.partitionBy("model_id", expr(f"0L{bitmask_terms}")).orderBy(
        *map(desc, (*order_by, *columns))
    )
    candidates = df.withColumn("_place", row_number().over(recency_window)).filter(
        "_place = 1"
    )
    return candidates.groupBy("model_id").agg(
        F.max("captured_at").alias("last_captured_at"),
        *(F.max(with_sort_key(name, order_by)).alias(name) for name in columns),
    )


def drop_timestamps(variants: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unwrap the struct columns from ``get_latest_with_timestamps`` to their plain values."""
    return variants.withColumns({name: col(f"{name}.{name}") for name in columns})


def get_latest_attributes(cleaned_df: DataFrame) -> DataFrame:
    """Return each variant's latest non-null value of every attribute; a row may combine several captures."""
    columns = get_existing_columns(cleaned_df, ATTRIBUTE_COLUMNS)
    return drop_timestamps(get_latest_with_timestamps(cleaned_df, columns), columns)


def backfill_attributes(df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Replace the attributes in ``df`` with those from ``get_latest_attributes``.

    An unseen variant gets the unknown brand and null for all other attributes.
    """
    lookup_df = attributes.drop("last_captured_at")
    return fill_brand(join_lookup(df.drop(*ATTRIBUTE_COLUMNS), lookup_df, ["model_id"]))
