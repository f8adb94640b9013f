"""Sort-based exact deduplication using only built-in DataFrame functions.

The normalised bytes are range-partitioned on sampled boundaries. Spark's external sort makes duplicates
adjacent within a partition, and each row's full content is compared with the previous row's, so hash
collisions cannot cause false matches. The texts are shuffled once.

The range key is salted so that a large duplicate group can be spread over many tasks. Only runs of
duplicates at a partition's two boundaries can continue in another partition; the first rows of those
runs are compared in a second pass to merge the groups.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    first,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from pricemend.llm.frames import get_shuffle_partitions, stage
from pricemend.llm.words import WHITE_SPACE

_PREFIX_BYTES = 24
_UNSALTED_BYTES = _PREFIX_BYTES + 8
_KEY_BYTES = _UNSALTED_BYTES + 8
_SAMPLED_PER_RANGE = 64
_ROW_BYTES = 256
_RUN = ["part", "run"]


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return regexp_replace(text, f"{WHITE_SPACE}+", "")


def group_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    priority: Column | None = None,
    n_ranges: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Rows are duplicates if their ``content`` (the text by default) is equal; null is treated as empty. Each
    group keeps the row with the highest ``priority``, breaking ties by smallest id, with nulls last.
    Identical rows are counted separately, and exactly one row per group is marked ``kept``. ``n_ranges``
    defaults to the session's shuffle partition count and does not affect the result. Other columns are
    ignored, and empty input returns no rows.
    """
    content = col("text") if content is None else content
    df = docs.select(
        "doc_id",
        coalesce(content.cast("string"), lit("")).cast("binary").alias("content"),
        (lit(0) if priority is None else priority).alias("priority"),
    )
    boundaries = _sample_range_boundaries(
        df, n_ranges or get_shuffle_partitions(docs.sparkSession)
    )
    runs = stage(_number_duplicate_runs(_partition_by_range(df, boundaries)))

    # Small enough to broadcast: at most two rows per partition, without their content.
    boundary_groups = broadcast(_merge_boundary_runs(runs))
    return runs.join(boundary_groups, _RUN, "left").select(
        "doc_id",
        when(isnull("group_size"), col("head_id"))
        .otherwise(col("keep_id"))
        .alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("is_head") & coalesce("leads_group", lit(True))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _range_key() -> Column:
    """Build the range key from a content prefix, a content hash to avoid skew on common prefixes, and a salt."""
    prefix = rpad(substring("content", 1, _PREFIX_BYTES), _PREFIX_BYTES, lit(b"\0"))
    hashes = (
        unhex(lpad(F.hex(xxhash64(name)), 16, "0")) for name in ("content", "doc_id")
    )
    return concat(prefix, *hashes)


def _sample_range_boundaries(df: DataFrame, n_ranges: int) -> list[bytes]:
    """Return sorted boundary keys that split a fixed-size sample into ranges of roughly equal byte size."""
    fraction = min(1.0, _SAMPLED_PER_RANGE * n_ranges / max(df.count(), 1))
    sample_df = df.sample(fraction, seed=0).select(
        _range_key(), length("content") + _ROW_BYTES
    )
    sample = sorted((bytes(key), size) for key, size in sample_df.collect())
    if not sample:
        return []
    cumulative_bytes = list(accumulate(size for _, size in sample))
    split_indices = {
        bisect_left(cumulative_bytes, cumulative_bytes[-1] * i / n_ranges)
        for i in range(1, n_ranges)
    }
    return sorted({sample[index][0] for index in split_indices})


def _partition_by_range(df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Repartition by ``part``, the number of boundaries below each row's key, found by binary search.

    ``is_at_edge`` flags rows whose key equals an adjacent boundary when the salt is ignored.
    """
    packed_boundaries = lit(b"".join(boundaries))
    partition_id = col("part")
    key = col("key")

    def get_boundary(index: Column, n_bytes: int) -> Column:
        in_bounds = index.between(0, len(boundaries) - 1)
        return when(
            in_bounds, substring(packed_boundaries, index * _KEY_BYTES + 1, n_bytes)
        )

    df = df.withColumns({"key": _range_key(), "part": lit(0)})
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        is_above_boundary = get_boundary(partition_id + step - 1, _KEY_BYTES) < key
        df = df.withColumn(
            "part", when(is_above_boundary, partition_id + step).otherwise(partition_id)
        )
    adjacent_boundaries = get_boundary(partition_id - 1, _UNSALTED_BYTES), get_boundary(
        partition_id, _UNSALTED_BYTES
    )
    df = df.withColumn(
        "is_at_edge", substring(key, 1, _UNSALTED_BYTES).isin(*adjacent_boundaries)
    )
    return df.drop("key").repartitionById(len(boundaries) + 1, "part")


def _priority_order() -> list[Column]:
    return [desc_nulls_last("priority"), asc_nulls_last("doc_id")]


def _number_duplicate_runs(partitioned: DataFrame) -> DataFrame:
    """Number the runs of duplicates in each partition, keeping content only for the first row of boundary runs."""
    sort_window = Window.partitionBy("part").orderBy("content", *_priority_order())
    content = col("content")
    is_run_start = ~content.eqNullSafe(lag(content).over(sort_window))
    flagged = partitioned.select(
        "part",
        "doc_id",
        "priority",
        row_number().over(sort_window).alias("place"),
        is_run_start.alias("is_head"),
        when(is_run_start, unhex(sha2(content, 256))).alias("digest"),
        when(is_run_start & col("is_at_edge"), content).alias("edge_content"),
    )

    cumulative_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy(*_RUN)
    with_run_ids = flagged.withColumn(
        "run", count_if("is_head").over(cumulative_window)
    )
    return with_run_ids.drop("place").withColumns(
        {
            "head_id": F.max(when(col("is_head"), col("doc_id"))).over(run_window),
            "run_size": count("*").over(run_window),
            "digest": F.max("digest").over(run_window),
        }
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    content_window = Window.partitionBy("edge_content")
    priority_window = content_window.orderBy(*_priority_order())
    return runs.filter(isnotnull("edge_content")).select(
        *_RUN,
        first("doc_id").over(priority_window).alias("keep_id"),
        F.sum("run_size").over(content_window).alias("group_size"),
        (row_number().over(priority_window) == 1).alias("leads_group"),
    )
