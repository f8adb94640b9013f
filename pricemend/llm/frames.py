"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from pricemend.llm.batches import Batches, to_lists
from pricemend.sources.workspace import new_scratch_path

# About 16 MB of ids. Above this threshold, the join shuffles the documents instead.
MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICE_LENGTH = 4096
# ``monotonically_increasing_id`` stores the row index within a partition in its lower bits.
_ROW_BITS = 33


def select_ids_and_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def require_one_text_per_id(digests: DataFrame) -> None:
    """Raise a ``ValueError`` if any ``doc_id`` has more than one distinct text ``digest``."""
    by_id = digests.groupBy("doc_id").agg(
        (F.min("digest") != F.max("digest")).alias("clashes")
    )
    n_ids, first_id = (
        by_id.filter("clashes").agg(count("doc_id"), F.min("doc_id")).first()
    )
    if n_ids:
        raise ValueError(
            f"different texts must have different ids; {n_ids} clash, the first being doc_id {first_id}"
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in this context as soon as the action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in shared storage and read it back.

    The staged table survives executor loss, so upstream shuffle files are deleted immediately.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def filter_by_ids(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Semi-join ``docs`` with ``ids`` on ``doc_id`` if ``keep`` is true; otherwise anti-join.

    The documents are not shuffled as long as the ids are small enough to broadcast.
    """
    ids = broadcast_ids(stage(ids.select("doc_id").distinct()))
    return docs.join(
        ids, docs["doc_id"] == ids["doc_id"], "left_semi" if keep else "left_anti"
    )


def broadcast_ids(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, staged table if it has at most ``MAX_BROADCAST_IDS`` rows."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def exclusive_running_sum(value_col: str, window: Window) -> Column:
    """Sum ``value_col`` over the preceding rows of an ordered window, excluding the current row."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(value_col)


def with_global_index(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Range-sort ``df`` and add a zero-based global row index as column ``name``.

    Only the per-partition row counts are processed in a single task.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = stage(
        sorted_df.select(
            struct("*").alias("row"),
            spark_partition_id().alias("part"),
            (monotonically_increasing_id() % (1 << _ROW_BITS)).alias("place"),
        )
    )
    offsets = indexed.groupBy("part").count()
    offsets = offsets.select(
        "part", exclusive_running_sum("count", Window.orderBy("part")).alias("first")
    )
    row = col("row").withField(name, col("first") + col("place"))
    return (
        indexed.join(broadcast(offsets), "part")
        .select(row.alias("row"))
        .select("row.*")
    )


def bucket_by_storage_order(df: DataFrame, name: str, n_buckets: int) -> DataFrame:
    """Split a Parquet table into ``n_buckets`` buckets of equal row count and add the bucket id as ``name``.

    Buckets follow the table's write order, which Spark does not preserve on read.
    Input that is not backed by a single Parquet table is first staged in its current order.
    """
    try:
        indexed = df.select(
            struct("*").alias("row"), "_metadata.file_path", "_metadata.row_index"
        )
    except AnalysisException:
        return bucket_by_storage_order(stage(df), name, n_buckets)
    indexed = indexed.withColumn("file", xxhash64("file_path"))
    counts = indexed.groupBy("file").agg(
        F.min("file_path").alias("path"), (F.max("row_index") + 1).alias("n_rows")
    )
    # Sort by path length first because part file numbers can exceed their five-digit padding.
    file_offset = exclusive_running_sum(
        "n_rows", Window.orderBy(F.length("path"), "path")
    )
    total_rows = F.sum("n_rows").over(Window.partitionBy())
    offsets = stage(
        counts.select("file", file_offset.alias("first"), total_rows.alias("total"))
    )
    row = col("row").withField(
        name, expr(f"int((first + row_index) * {n_buckets} div total)")
    )
    return (
        indexed.join(broadcast_ids(offsets), "file")
        .select(row.alias("row"))
        .select("row.*")
    )


def sum_over_partitions(
    df: DataFrame, vector_fn: Callable[[Batches], Iterator[np.ndarray]], length: int
) -> np.ndarray:
    """Sum the vectors of size ``length`` that ``vector_fn`` yields for the batches of ``df``.

    Each task emits its partial sum in slices so that the slices can be reduced in parallel.
    """
    bounds = np.append(np.arange(0, length, _SLICE_LENGTH), length)

    def sum_partition(batches: Batches) -> Batches:
        total = sum(vector_fn(batches), np.zeros(length))
        if total.any():
            yield pa.record_batch(
                {"start": bounds[:-1], "values": to_lists(total, bounds)}
            )

    slices = df.mapInArrow(sum_partition, "start long, values array<double>").groupBy(
        "start"
    )
    summed = slices.agg(
        vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values")
    )
    with shuffle_cleanup(df.sparkSession):
        table = summed.toArrow().sort_by("start")
    return (
        table["values"].combine_chunks().flatten().to_numpy()
        if len(table)
        else np.zeros(length)
    )
