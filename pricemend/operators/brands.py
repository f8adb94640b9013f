"""Build the brand vocabulary, grouping rare brands, and apply frequency and ordinal encoding."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from pricemend.operators.cleaning import fill_brand
from pricemend.operators.skew import join_lookup
from pricemend.sources.workspace import create_local_df, materialize

RARE_BRAND = "rare"
MIN_BRAND_ROWS = 10


def fit_vocabulary(
    history: DataFrame, min_rows: int = MIN_BRAND_ROWS, weight: str | None = None
) -> DataFrame:
    """Return one row per ``brand_clean``, with its relative frequency and its index in code-point order.

    Brands are free text entered by sellers, so the vocabulary grows with the data. Indices are therefore
    assigned from partition offsets after a distributed sort. ``weight`` names a column with the number
    of captures that each row represents.
    """
    brand_or_rare = when(col("count") >= min_rows, col("brand")).otherwise(RARE_BRAND)
    entries = materialize(
        fill_brand(history)
        .groupBy("brand")
        .agg(F.sum(weight or lit(1)).alias("count"))
        .groupBy(brand_or_rare.alias("brand_clean"))
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_brands"))
        .orderBy("brand_clean")
        .withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = entries.groupBy("part").agg(
        F.min("serial").alias("first_serial"),
        count("*").alias("n_entries"),
        F.sum("n_rows").alias("n_rows"),
    )
    partitions = sorted(partition_stats.collect())
    start_indices = accumulate(
        (partition.n_entries for partition in partitions), initial=0
    )
    offsets = create_local_df(
        history.sparkSession,
        [
            (partition.part, start - partition.first_serial)
            for partition, start in zip(partitions, start_indices)
        ],
        "part int, shift bigint",
    )
    return entries.join(offsets, "part").select(
        "brand_clean",
        "n_rows",
        "n_brands",
        (col("n_rows") / sum(partition.n_rows for partition in partitions)).alias(
            "brand_freq"
        ),
        (col("serial") + col("shift")).alias("brand_encoded"),
    )


def encode(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``brand_clean``, ``brand_freq`` and ``brand_encoded``.

    Out-of-vocabulary brands are treated as rare, and get zeros if the vocabulary has no rare entry.
    """
    encodings = vocabulary.select("brand_clean", "brand_freq", "brand_encoded")
    rare_encoding = encodings.filter(col("brand_clean") == RARE_BRAND)
    joined_df = join_lookup(
        fill_brand(df), encodings.withColumn("brand", col("brand_clean")), ["brand"]
    )
    fallbacks = {
        name: coalesce(name, rare_encoding.agg(F.max(name)).scalar(), lit(0))
        for name in ("brand_freq", "brand_encoded")
    }
    return joined_df.withColumns(fallbacks).fillna({"brand_clean": RARE_BRAND})
