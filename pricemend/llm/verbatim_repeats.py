"""Exact-match pass that runs after chaining so that no verbatim repeat of another document is missed.

A seed is matched to only two of its occurrences. If both are just fragments of a passage, two later
documents containing the full passage are never compared. All seeds of such a passage are shared,
though, so it must lie in a contiguous run of shared seeds. Within those runs, every ``min_words``
window that alignment has not already identified as a copy is hashed and joined to its first occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    dense_rank,
    exists,
    explode,
    floor,
    greatest,
    inline,
    lit,
    struct,
)

from pricemend.llm.batches import Batches, concat_ranges, rebatch_by_text_size
from pricemend.llm.chaining import PassageSettings
from pricemend.llm.seed_join import match_first_occurrences
from pricemend.llm.spans import broadcast_if_small, merge_spans
from pricemend.llm.words import GOLDEN_RATIO, Words


def find_missed_repeats(
    docs: DataFrame,
    shared_seeds: DataFrame,
    alignments: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return zero-edit passages for text that repeats another document but is not covered by ``alignments``.

    ``shared_seeds`` comes from ``find_recurring_seeds``; ``alignments`` lists each passage's ``verbatim`` spans.
    """
    matches = match_first_occurrences(
        _find_uncovered_windows(
            docs,
            _find_dense_spans(shared_seeds, settings),
            alignments,
            settings.min_words,
        )
    )
    passages = _merge_adjacent_windows(
        matches.filter(col("doc_id") != col("source_id")), settings.min_words
    )
    covered_spans = alignments.groupBy("doc_id").agg(
        merge_spans(collect_set(struct("start", "end"))).alias("known")
    )
    is_covered = exists(
        "known", lambda span: (span.start <= col("start")) & (col("end") <= span.end)
    )
    missed_passages = passages.join(covered_spans, "doc_id", "left").filter(
        ~is_covered.eqNullSafe(True)
    )
    return missed_passages.drop("known").withColumn("edits", lit(0))


def _find_dense_spans(shared_seeds: DataFrame, settings: PassageSettings) -> DataFrame:
    """Find spans of at least ``min_words`` in which every ``window`` consecutive k-mers include a shared seed."""
    seed_end = col("start") + col("length")
    padding = settings.window - 1
    return (
        shared_seeds.groupBy("doc_id", "unbroken")
        .agg(
            greatest(F.min("start") - padding, lit(0)).alias("start"),
            (F.max(seed_end) + padding).alias("end"),
        )
        .filter(col("end") - col("start") >= settings.min_words)
    )


def _find_uncovered_windows(
    docs: DataFrame, dense_spans: DataFrame, alignments: DataFrame, size: int
) -> DataFrame:
    """Return a seed for each ``size``-word window that is inside a dense span but not inside a verbatim span."""
    spans = dense_spans.select(
        "doc_id", struct("start", "end").alias("stretch")
    ).unionByName(
        alignments.select("doc_id", explode("verbatim").alias("verbatim")),
        allowMissingColumns=True,
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        *(collect_set(name).alias(name) for name in ("stretch", "verbatim"))
    )

    def hash_windows(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"])
            positions = np.flatnonzero(
                _is_within_spans(batch["stretch"], words, size)
                & ~_is_within_spans(batch["verbatim"], words, size)
            )
            word_hashes = words.hashes()
            window_hashes = np.zeros(len(positions), np.uint64)
            for offset in range(size):
                window_hashes = (
                    window_hashes * GOLDEN_RATIO + word_hashes[positions + offset]
                )
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            doc_ids = batch["doc_id"].take(text_indices)
            starts = (positions - words.bounds[text_indices]).astype(np.int32)
            yield pa.record_batch(
                {
                    "kmer": window_hashes.view(np.int64),
                    "doc_id": doc_ids,
                    "start": starts,
                }
            )

    hashed_windows = docs.join(broadcast_if_small(spans_by_doc), "doc_id").mapInArrow(
        hash_windows, "kmer long, doc_id long, start int"
    )
    return hashed_windows.withColumn("length", lit(size))


def _is_within_spans(spans: pa.Array, words: Words, size: int) -> np.ndarray:
    """Return a mask of the words that start a ``size``-word window contained in one of their text's ``spans``."""
    text_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    starts, ends = (
        words.bounds[text_indices] + endpoints.to_numpy()
        for endpoints in spans.flatten().flatten()
    )
    n_windows = np.minimum(ends, words.bounds[text_indices + 1]) - starts - size + 1
    is_within = np.zeros(words.bounds[-1], bool)
    is_within[concat_ranges(starts, np.maximum(n_windows, 0))] = True
    return is_within


def _merge_adjacent_windows(matches: DataFrame, size: int) -> DataFrame:
    """Merge windows that are consecutive in both documents into passages.

    Among passages that start in the same ``size``-word block, keep the first and last, which cover the rest.
    """
    offset = col("source_start") - col("start")
    diagonal_window = Window.partitionBy("doc_id", "source_id", "offset").orderBy(
        "start"
    )
    runs = (
        matches.repartition("doc_id")
        .withColumn("offset", offset)
        .withColumn("run", col("start") - dense_rank().over(diagonal_window))
        .groupBy("doc_id", "source_id", "offset", "run")
        .agg(F.min("start").alias("start"), (F.max("start") + size).alias("end"))
    )
    source_cols = (
        (col(endpoint) + col("offset")).alias(f"source_{endpoint}")
        for endpoint in ("start", "end")
    )
    passage = struct("start", "end", "source_id", *source_cols)
    first_and_last = array_distinct(array(F.min(passage), F.max(passage))).alias(
        "outer"
    )
    return (
        runs.groupBy("doc_id", floor(col("start") / size))
        .agg(first_and_last)
        .select("doc_id", inline("outer"))
    )
