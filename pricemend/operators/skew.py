"""Join and grouping helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricemend.sources.workspace import materialize

GROUP_LIMIT_SETTING = "spark.pricemend.maxGroupRows"
DEFAULT_GROUP_LIMIT = 200_000

Transform = Callable[[DataFrame], DataFrame]


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may hold or sort."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key, using null-safe equality.

    There is no broadcast hint, because lookup tables grow with the marketplace: Spark broadcasts
    small ones and otherwise splits the skewed partitions of a shuffle join. Skew join optimization
    only applies if no aggregate or other join on the same key shares the stage. The null-safe
    condition ensures that by giving the join its own partitioning.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``table`` to the keys present in ``rows`` with a semi join.

    A left join cannot broadcast its left side. Pre-filtering lets a small batch prune a large
    table during the scan, where a plain lookup would shuffle the whole table.
    """
    return join_lookup(table, rows.select(*keys).distinct(), keys, "left_semi")


def enrich_distinct_keys(
    rows: DataFrame,
    keys: Sequence[str],
    enrich: Transform,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Run a chain of lookups on the distinct ``keys``, so that the wide rows are joined only once.

    To avoid an extra scan of ``rows``, pass ``keys_df``, a smaller DataFrame containing all of its keys.
    """
    return join_lookup(
        rows,
        enrich((rows if keys_df is None else keys_df).select(*keys).distinct()),
        keys,
    )


def dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small: Transform,
    large: Transform,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Route each group to a transform based on its row count, and union the results.

    ``small`` receives the groups within ``get_group_limit`` and may process each in a single task.
    ``large`` receives any oversized groups and must distribute them across tasks. Both must return
    the same columns. ``rows`` is read more than once, so materialize it first if it is expensive to
    compute, or pass ``sizes``: a DataFrame whose ``n_rows`` sum to the size of each group.
    """
    counts = (
        rows.groupBy(*keys).count()
        if sizes is None
        else sizes.groupBy(*keys).agg(F.sum("n_rows").alias("count"))
    )
    large_keys = materialize(
        counts.filter(col("count") > get_group_limit(rows.sparkSession)).drop("count")
    )
    if large_keys.isEmpty():
        return small(rows)
    small_groups = join_lookup(rows, large_keys, keys, "left_anti")
    large_groups = join_lookup(rows, large_keys, keys, "left_semi")
    return small(small_groups).unionByName(large(large_groups))
