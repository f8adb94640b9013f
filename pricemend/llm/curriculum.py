"""Mix data sources according to weights that change over the course of training.

Training time runs from 0 to 1, and each source's weight is a piecewise linear function of time.
The total integral determines the source's share of the token budget. The cumulative integral, scaled
to that share, gives the number of its tokens that should have been seen by a given time. Each source's
documents are ordered by a seeded hash and repeated once per epoch. Inverting the cumulative integral
at a document's token offset gives its scheduled time, and a range sort on that time interleaves
all sources.

Sources are never collected to the driver, so their number is unbounded. Each source is split into hash
buckets (the ``lane`` column) so that no single task processes all its documents or their running sum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    element_at,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from pricemend.llm.frames import (
    broadcast_ids,
    with_global_index,
    stage,
    exclusive_running_sum,
)
from pricemend.llm.words import WORD
from pricemend.sources.workspace import new_scratch_path, scratch_scope

_LANE = ["source_key", "lane"]
_ORDER = ["time", "doc_id", "epoch"]
# Target partition size in words or tokens, about 100 MB of text.
_SIZE_PER_RANGE = 1 << 24


@dataclass(frozen=True)
class MixSettings:
    """Data mix settings: ``budget`` is a multiple of the corpus size; ``max_epochs`` caps uses per document."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def plan_mix(
    docs: DataFrame,
    size: Column,
    schedule: DataFrame,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Add the sampling plan columns ``size``, ``source_size``, ``target`` and ``times`` to ``docs``.

    ``docs`` must have ``doc_id`` and ``source``. ``schedule`` has one row per ``source``, with ``weights``
    at evenly spaced times from 0 to 1. A single weight is constant; null or negative weights count as 0.
    A source's ``target`` is capped at ``max_epochs`` times its size, and the excess is redistributed to the
    other sources by weight. Documents are never split, so a source misses its target by at most half a
    document. ``times`` holds the scheduled training time of each occurrence of the document.

    A null source is treated as a regular source. Sources without a schedule and documents of null or
    zero size are never sampled. Rows with a null or duplicate id are treated as separate documents. The
    four new columns overwrite existing columns of the same name. Empty input returns no rows.
    """
    n_buckets = math.isqrt(docs.count()) + 1
    shuffle_hash = xxhash64(lit(settings.seed), "doc_id")
    rows = docs.select(
        struct("*").alias("row"),
        _source_key(),
        pmod(shuffle_hash, lit(n_buckets)).alias("lane"),
        shuffle_hash.alias("draw"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    buckets = stage(rows.groupBy(*_LANE).agg(F.sum("size").alias("lane_size")))
    bucket_offset = exclusive_running_sum(
        "lane_size", Window.partitionBy("source_key").orderBy("lane")
    )
    sources = _with_targets(_aggregate_sources(buckets, schedule), settings)
    buckets = stage(
        buckets.withColumn("lane_start", bucket_offset).join(sources, "source_key")
    )

    offset = col("lane_start") + exclusive_running_sum(
        "size", Window.partitionBy(*_LANE).orderBy("draw", "size")
    )
    with_midpoints = rows.join(buckets, _LANE).withColumn(
        "middle", offset + col("size") / 2
    )
    epoch_offsets = array(
        *(
            col("middle") + epoch * col("source_size")
            for epoch in range(settings.max_epochs)
        )
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda x: (col("size") > 0) & (x < col("target"))
    )
    times = transform(
        sampled_offsets,
        lambda x: _invert_weight_integral(x / col("target") * col("weight")),
    )

    row = col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, col(name))
    return with_midpoints.select(row.withField("times", times).alias("row")).select(
        "row.*"
    )


def sort_by_training_order(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` to one row per document occurrence, sorted by ``time``.

    Existing ``time`` and ``epoch`` columns are overwritten.
    """
    return _explode_epochs(plan).orderBy(*_ORDER)


def assign_training_positions(plan: DataFrame) -> DataFrame:
    """Return the rows of ``sort_by_training_order`` with a zero-based ``position`` column."""
    return with_global_index(_explode_epochs(plan), "position", *_ORDER)


def mix_documents(
    docs: DataFrame,
    size: Column,
    schedule: DataFrame,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Sample ``docs`` according to ``plan_mix`` and return the unmodified rows in training order.

    Planning uses only ids, sources and sizes; full documents are joined back for the final range sort. Rows
    with a null or duplicate id have no unique join key, so they carry all their columns through planning.
    """
    spark = docs.sparkSession
    plan_path = new_scratch_path(spark)
    rows = docs.select(
        "doc_id", "source", size.alias("size"), struct("*").alias("document")
    )
    with scratch_scope(spark):
        sizes = stage(rows.drop("document").filter(isnotnull("doc_id")))
        duplicate_ids = broadcast_ids(
            stage(sizes.groupBy("doc_id").count().filter("count > 1"))
        )
        unkeyed = rows.filter(isnull("doc_id")).unionByName(
            rows.join(duplicate_ids, "doc_id", "left_semi")
        )
        entries = stage(
            unkeyed.unionByName(
                sizes.join(duplicate_ids, "doc_id", "left_anti"),
                allowMissingColumns=True,
            )
        )
        plan = assign_training_positions(
            stage(plan_mix(entries, col("size"), schedule, settings))
        )
        plan = stage(plan.select("doc_id", "position", "size", "document"), plan_path)

    n_rows, total_size = plan.agg(count("*"), F.sum("size")).first()
    n_ranges = max(
        math.ceil((total_size or 0) / _SIZE_PER_RANGE),
        spark.sparkContext.defaultParallelism,
    )
    joined = rows.join(
        broadcast_ids(plan.filter(isnull("document")).select("doc_id", "position")),
        "doc_id",
    )
    positioned = (
        joined.select(plan.columns)
        .union(plan.filter(isnotnull("document")))
        .select("position", "document")
    )
    partitioned = positioned.repartitionById(
        n_ranges, expr(f"int(position div {n_rows // n_ranges + 1})")
    )
    return partitioned.sortWithinPartitions("position").select("document.*")


def _explode_epochs(plan: DataFrame) -> DataFrame:
    return (
        plan.drop("epoch", "time")
        .select("*", posexplode("times").alias("epoch", "time"))
        .drop("times")
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source`` so that joins and windows share a partitioning."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _aggregate_sources(buckets: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute each source's size, ``weights``, cumulative integral (``areas``) and total integral (``weight``)."""
    sizes = buckets.groupBy("source_key").agg(F.sum("lane_size").alias("source_size"))
    source_weights = schedule.groupBy(_source_key()).agg(
        F.max(col("weights").cast("array<double>")).alias("weights")
    )
    weights = col("weights")
    knots = when(F.size(weights) > 1, weights).otherwise(
        array_repeat(get(weights, 0), 2)
    )
    n_segments = F.size(weights) - 1

    def add_trapezoid(acc: Column, i: Column) -> Column:
        return array_append(
            acc, acc[i] + (weights[i] + weights[i + 1]) / (2 * n_segments)
        )

    return stage(
        sizes.join(source_weights, "source_key", "left")
        .withColumn(
            "weights", transform(knots, lambda weight: greatest(weight, lit(0.0)))
        )
        .withColumn(
            "areas",
            aggregate(sequence(lit(0), n_segments - 1), array(lit(0.0)), add_trapezoid),
        )
        .withColumn("weight", element_at("areas", -1))
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the token budget by weight, redistributing the excess from capped sources (water-filling)."""
    weight = col("weight")
    cap = col("source_size") * float(settings.max_epochs)
    tokens_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * tokens_per_weight >= cap)
        remaining_budget = F.sum(
            col("source_size") * settings.budget - when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = when(~is_capped & (weight > 0), weight)
        n_uncapped, ratio = sources.agg(
            count(uncapped_weight), remaining_budget / F.sum(uncapped_weight)
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return sources.withColumn("target", least(weight * tokens_per_weight, cap))
        tokens_per_weight = max(tokens_per_weight, ratio)
        prev_n_uncapped = n_uncapped


def _invert_weight_integral(area: Column) -> Column:
    """Return the time at which the source's weight integral reaches ``area``, which must be positive."""
    weights, areas = col("weights"), col("areas")
    n_segments = F.size(weights) - 1
    i = F.size(F.filter(areas, lambda x: x < area)) - 1
    intercept = weights[i]
    slope = weights[i + 1] - weights[i]
    remaining_area = (area - areas[i]) * n_segments
    # Solve intercept * x + slope * x^2 / 2 = remaining_area in a form that remains valid when the slope is zero.
    sqrt_discriminant = sqrt(
        greatest(intercept * intercept + 2 * slope * remaining_area, lit(0.0))
    )
    return (
        i + least(2 * remaining_area / (intercept + sqrt_discriminant), lit(1.0))
    ) / n_segments
