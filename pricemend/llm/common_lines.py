"""Remove boilerplate lines shared by many documents, such as menus, cookie notices and licence headers.

Lines are exploded, normalized and hashed to count distinct documents per hash, so only hashes and positions
are shuffled. The positions to drop are then joined back to each document, and its text is rebuilt from the
remaining lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from pricemend.llm.frames import MAX_BROADCAST_IDS, stage
from pricemend.llm.hot_keys import skew_aware_join
from pricemend.llm.plain_text import lower_ascii, stripped
from pricemend.sources.workspace import new_scratch_path, scratch_scope

MIN_DOCUMENTS = 10


def normalize_line(line: Column) -> Column:
    """Trim leading and trailing ASCII whitespace from ``line`` and lowercase A-Z."""
    return lower_ascii(stripped(line))


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    key: Callable[[Column], Column] = normalize_line,
) -> DataFrame:
    """Drop lines whose ``key`` appears in at least ``min_documents`` documents, preserving all other columns.

    Adds or replaces ``n_lines`` (the original line count) and ``dropped_lines`` (sorted, zero-based positions).
    Lines are split on line feeds, and retained lines are unchanged. Lines with an empty key are always kept.
    Null text is treated as one empty line. The output text is empty if the input is null or all lines are dropped.

    A document is identified by its nullable id and its text. Duplicate rows count as one document, however
    often a line repeats within them, and have the same lines dropped. Processing time is linear in text length,
    and empty input produces empty output.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    document_key = struct("doc_id", xxhash64(text).alias("text_hash"))
    keyed_docs = docs.select(
        document_key.alias("document"), struct("*").withField("text", text).alias("row")
    )
    lines = col("lines")
    dropped_positions = coalesce("dropped", array())
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    output_row = (
        col("row")
        .withField(
            "text",
            array_join(
                transform(retained_positions, lambda position: lines[position]), "\n"
            ),
        )
        .withField("n_lines", size(lines).cast("long"))
        .withField("dropped_lines", dropped_positions)
    )
    joined = keyed_docs.join(
        _dropped_positions(keyed_docs, min_documents, key), "document", "left"
    )
    return joined.withColumn("lines", _split_lines()).select(inline(array(output_row)))


def _split_lines() -> Column:
    return split("row.text", "\n")


def _dropped_positions(
    docs: DataFrame, min_documents: int, key: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``dropped`` positions per affected ``document``, broadcast if small to avoid shuffling text."""
    spark = docs.sparkSession
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        exploded = docs.select(
            "document",
            posexplode(transform(_split_lines(), key)).alias("position", "key"),
        )
        non_empty = exploded.filter(col("key") != "")
        lines = stage(
            non_empty.select(
                "document",
                "position",
                unhex(sha2("key", 256)).substr(1, 16).alias("hash"),
            )
        )
        counts = lines.groupBy("hash").agg(
            count_distinct("document").alias("n_documents"), count("*").alias("n")
        )
        common_hashes = stage(counts.filter(col("n_documents") >= min_documents))
        positions_by_doc = skew_aware_join(lines, common_hashes, "hash", "n").groupBy(
            "document"
        )
        dropped = stage(
            positions_by_doc.agg(sort_array(collect_set("position")).alias("dropped")),
            output_path,
        )
    # Estimate the broadcast size, counting each document key as a few extra positions.
    n_entries = dropped.agg(F.sum(size("dropped") + 8)).first()[0] or 0
    return broadcast(dropped) if n_entries <= MAX_BROADCAST_IDS else dropped
