"""Unpivot and union helpers that let one aggregation cover several levels or tiers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnotnull, lit, named_struct

from pricemend.schema import ENTITY_KEYS


def stack(
    df: DataFrame, label_col: str, value_col: str, columns: Mapping[str, Column | str]
) -> DataFrame:
    """Repeat each row per entry in ``columns``, with the key in ``label_col`` and the value in ``value_col``."""
    entries = [
        named_struct(lit(label_col), lit(name), lit(value_col), column)
        for name, column in columns.items()
    ]
    return df.select("*", inline(array(*entries)))


def by_entity(df: DataFrame) -> DataFrame:
    """Explode each row into one row per non-null entity key, adding ``entity_level`` and ``entity_id``."""
    return stack(df, "entity_level", "entity_id", ENTITY_KEYS).filter(
        isnotnull("entity_id")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
