"""Decompose each day's anchor ratios into market, category and shop effects.

Uses Tukey's median polish on log ratios. The market effect is the overall median, and the category
and shop effects are fitted alternately, each as the median residual with the other held fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, isnotnull, lit, log, median, struct

from pricemend.operators.calibration import filter_anchors
from pricemend.operators.quantiles import aggregate_with_medians
from pricemend.operators.reshape import stack, union_all
from pricemend.operators.skew import dispatch_by_group_size, join_lookup
from pricemend.sources.workspace import materialize

DEFAULT_SWEEPS = 10

_DAY = "capture_date"
_LEVEL_KEYS = {"global": "market_id", "category": "cat_id", "shop": "shop_id"}
# The steps in one sweep, as (level to update, level to hold fixed).
_SWEEP_STEPS = (("category", "shop"), ("shop", "category"))


def fit_joint_factors(
    predictions: DataFrame, n_sweeps: int = DEFAULT_SWEEPS
) -> DataFrame:
    """Fit one ``factor`` per day and effect. Their product across levels is the calibration factor."""
    is_valid = isnotnull("cat_id") & (col("price") > 0) & (col("raw_price") > 0)
    anchors = (
        filter_anchors(predictions)
        .filter(is_valid)
        .select(
            _DAY,
            lit(0).cast("bigint").alias("market_id"),
            "cat_id",
            "shop_id",
            log(col("price") / col("raw_price")).alias("log_ratio"),
        )
    )
    effects = dispatch_by_group_size(
        anchors,
        [_DAY],
        small=lambda df: _median_polish_with_windows(df, n_sweeps),
        large=lambda df: _median_polish_with_joins(df, n_sweeps),
    )
    return effects.select(
        _DAY, "factor_level", "entity_id", "n_anchors", exp("effect").alias("factor")
    )


def _partial_residual(fixed_level: str) -> Column:
    return col("log_ratio") - col("global") - col(fixed_level)


def _median_polish_with_windows(anchors: DataFrame, n_sweeps: int) -> DataFrame:
    """Run median polish for days with few anchors, reusing a single shuffle by day for all steps."""
    market_effect = median("log_ratio").over(Window.partitionBy(_DAY))
    df = anchors.withColumns({"global": market_effect, "shop": lit(0.0)})
    for level, fixed_level in _SWEEP_STEPS * n_sweeps:
        level_window = Window.partitionBy(_DAY, _LEVEL_KEYS[level])
        df = df.withColumn(
            level, median(_partial_residual(fixed_level)).over(level_window)
        )
    effect_structs = {
        level: struct(col(key).alias("entity_id"), col(level).alias("effect"))
        for level, key in _LEVEL_KEYS.items()
    }
    return (
        stack(df, "factor_level", "member", effect_structs)
        .groupBy(_DAY, "factor_level", "member.entity_id")
        .agg(count("*").alias("n_anchors"), F.max("member.effect").alias("effect"))
    )


def _median_polish_with_joins(anchors: DataFrame, n_sweeps: int) -> DataFrame:
    """Run distributed median polish for days with many anchors, materializing each step to truncate lineage."""
    effects: dict[str, DataFrame] = {}

    def fit_effect(df: DataFrame, level: str, value: Column) -> None:
        medians = aggregate_with_medians(
            df.withColumn("value", value),
            [_DAY, _LEVEL_KEYS[level]],
            {"effect": "value"},
            count("*").alias("n_anchors"),
        )
        effects[level] = materialize(medians)

    def join_effect(df: DataFrame, level: str) -> DataFrame:
        if level not in effects:
            return df.withColumn(level, lit(0.0))
        join_keys = [_DAY, _LEVEL_KEYS[level]]
        return join_lookup(
            df, effects[level].select(*join_keys, col("effect").alias(level)), join_keys
        )

    anchors = materialize(anchors)
    fit_effect(anchors, "global", col("log_ratio"))
    anchors = materialize(join_effect(anchors, "global"))
    for level, fixed_level in _SWEEP_STEPS * n_sweeps:
        fit_effect(
            join_effect(anchors, fixed_level), level, _partial_residual(fixed_level)
        )
    return union_all(
        table.withColumnRenamed(_LEVEL_KEYS[level], "entity_id").withColumn(
            "factor_level", lit(level)
        )
        for level, table in effects.items()
    )
