"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` q-grams with the text, all on ``k + 1`` adjacent diagonals. Shared
q-grams are counted in overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006), and only the
bands that reach this threshold are aligned. The filter has no false negatives.

The benchmark is sent to tasks in bounded-size blocks, so the documents are never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pricemend.llm.batches import Batches, rebatch_by_text_size
from pricemend.llm.frames import filter_by_ids, select_ids_and_texts, stage
from pricemend.llm.q_grams import MatchSettings, PassageIndex, case_folding_table

_CHUNK_BYTES = 1 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Find the best match for each benchmark passage in each document that contains it.

    ``benchmark`` must have ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``passage`` (within the
    item), ``is_short`` (whether the item is short enough to match by chance), ``edits`` (edit distance), and
    the match's ``start`` and exclusive ``end`` as code point offsets in the original text.

    Ties resolve to the earliest match. Null and empty texts never match, and null ids are preserved.
    Duplicate documents produce duplicate matches, while benchmark items are deduplicated. Other
    columns are ignored, and either input may be empty.
    """
    docs = select_ids_and_texts(docs)
    items = (
        benchmark.select("item_id", col("text").cast("string"))
        .filter(length("text") > 0)
        .distinct()
    )
    n_chars = items.agg(F.sum(length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_chars / settings.block_chars)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    matches = (
        stage(_find_passage_matches(docs, items.filter(block_id == i), settings))
        for i in range(n_blocks)
    )
    return reduce(DataFrame.unionByName, matches)


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and per-item matches (``leaks``) for each row of ``docs``."""
    item_matches = matches.groupBy("doc_id", "item_id", "is_short").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("fewest_edits"),
    )
    match_struct = struct("item_id", "start", "end", "fewest_edits", "is_short")
    doc_matches = item_matches.groupBy("doc_id").agg(
        sort_array(collect_list(match_struct)).alias("leaks")
    )
    leaks_or_empty = coalesce("leaks", array())
    return (
        docs.select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("leaks").alias("contaminated"),
            size(leaks_or_empty).alias("n_items"),
            leaks_or_empty.alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark match. All columns and rows with null ids are preserved."""
    return filter_by_ids(
        docs, find_contamination(docs, benchmark, settings), keep=False
    )


def _find_passage_matches(
    docs: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    items_table = items.toArrow()
    item_ids = items_table["item_id"].combine_chunks()
    indexes = PassageIndex.build(
        items_table["text"].to_pylist(), case_folding_table(), settings
    )
    item_id_type = items.schema["item_id"].dataType.simpleString()
    schema = {
        "doc_id": "long",
        "item_id": item_id_type,
        "passage": "long",
        "is_short": "boolean",
    }
    schema |= dict.fromkeys(("edits", "start", "end"), "long")

    def search_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            for index in indexes:
                doc_idx, item_idx, *details = index.search(batch["text"].to_pylist())
                yield pa.record_batch(
                    [batch["doc_id"].take(doc_idx), item_ids.take(item_idx), *details],
                    list(schema),
                )

    return docs.mapInArrow(
        search_batches, ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    )
