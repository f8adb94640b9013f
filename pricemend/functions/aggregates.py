"""Aggregates with fixed-size buffers, so they combine map-side regardless of data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    isnotnull,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

# Order captures by timestamp, breaking ties by row position in the source.
RECENCY_ORDER = ("captured_at", "row_id")


def with_sort_key(column: str, order_by: Sequence[str] = RECENCY_ORDER) -> Column:
    """Return a struct of ``order_by`` and ``column`` whose max is the latest value; null if ``column`` is null."""
    return when(isnotnull(column), struct(*order_by, column))


def latest_non_null(column: str, order_by: Sequence[str] = RECENCY_ORDER) -> Column:
    """Return the latest value in the group, ignoring nulls."""
    return F.max(with_sort_key(column, order_by)).getField(column)


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation, or exactly 0 if the group has fewer than two distinct values."""
    return when(F.min(column) < F.max(column), stddev_samp(column)).otherwise(0.0)


def coefficient_of_variation(column: str) -> Column:
    """Return the sample standard deviation divided by the mean, or 0 if the mean is 0 or null."""
    return coalesce(try_divide(sample_stddev(column), avg(column)), lit(0.0))


def sum_squared_deviations(column: str) -> Column:
    """Return the sum of squared deviations from the mean, used to merge standard deviations across groups."""
    return var_pop(column) * F.count(column)


def stddev_from_squared_deviations(
    sum_sq_dev: Column, count: Column, min_value: Column, max_value: Column
) -> Column:
    """Compute ``sample_stddev`` from a merged ``sum_squared_deviations``."""
    return when(
        min_value < max_value, sqrt(greatest(sum_sq_dev, lit(0.0)) / (count - 1))
    ).otherwise(0.0)


def merge_squared_deviations(sum_sq_dev: str, count: str, total: str) -> Column:
    """Merge the ``sum_squared_deviations`` of several groups, using each group's count and total.

    The between-group term is expressed as covariances, which Spark accumulates around running means.
    This avoids losing precision on large prices with low variance.
    """
    group_mean = try_divide(total, count)
    overall_mean = try_divide(F.sum(total), F.sum(count))
    between_groups = F.count(group_mean) * (
        covar_pop(group_mean, total) - overall_mean * covar_pop(group_mean, count)
    )
    return F.sum(sum_sq_dev) + between_groups


def price_moments() -> list[Column]:
    """Return mergeable aggregates of ``price``: count, sum, sum of squared deviations (``spread``), min and max."""
    return [
        F.count("price").alias("price_count"),
        F.sum(col("price").cast("double")).alias("total"),
        sum_squared_deviations("price").alias("spread"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
    ]


def merge_price_moments() -> list[Column]:
    """Return aggregates that roll up partial ``price_moments`` to a coarser grain."""
    return [
        F.sum("price_count").alias("price_count"),
        F.sum("total").alias("total"),
        merge_squared_deviations("spread", "price_count", "total").alias("spread"),
        F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"),
    ]
