"""Shrink oversized buckets in the Jaccard join without changing any similarity score.

A private n-gram, one that appears in no other candidate, adds to the size of its set but not to any
intersection. Equal-sized sets that differ only in private n-grams are called twins. They have the same
similarity to any third set, so only one representative per group needs to be compared. Oversized buckets
usually come from templated pages, which therefore need only a few comparisons regardless of their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count

from pricemend.llm.batches import Batches, rebatch_by_text_size
from pricemend.llm.frames import filter_by_ids, stage
from pricemend.llm.minhash import NgramSets
from pricemend.sources.workspace import create_local_df

_TWIN_SCHEMA = "doc_id long, head long, n_family long, twin_similarity double"
_FAMILY = ["public_digest", "n_ngrams", "n_private"]


def find_twins(
    docs: DataFrame, ngram_sets: DataFrame, bucket_members: DataFrame, n: int
) -> DataFrame:
    """Find the ``ngram_sets`` that have a twin among the members of multi-block buckets.

    Returns ``doc_id``, ``head`` (the smallest id in its twin group), ``n_family`` (the group's row
    count, including duplicates) and ``twin_similarity`` (the similarity of any two sets in the group).
    """
    hot_doc_ids = stage(
        bucket_members.filter(col("n_blocks") > 1).select("doc_id").distinct()
    )
    if hot_doc_ids.isEmpty():
        return create_local_df(docs.sparkSession, [], _TWIN_SCHEMA)
    candidate_buckets = (
        bucket_members.join(hot_doc_ids, "doc_id").select("bucket").distinct()
    )
    candidates = filter_by_ids(
        docs, bucket_members.join(candidate_buckets, "bucket"), keep=True
    )
    private_by_doc = _private_ngrams(candidates, n).groupBy("doc_id")
    private_by_doc = private_by_doc.agg(
        count("*").alias("n_private"), bit_xor("ngram").alias("private_digest")
    )
    keyed_sets = stage(
        ngram_sets.join(private_by_doc.join(hot_doc_ids, "doc_id"), "doc_id")
        .withColumn("public_digest", col("digest").bitwiseXOR(col("private_digest")))
        .select("doc_id", "n_copies", *_FAMILY)
    )
    twin_groups = keyed_sets.groupBy(*_FAMILY).agg(
        F.min("doc_id").alias("head"),
        F.sum("n_copies").alias("n_family"),
        count("*").alias("n_sets"),
    )
    similarity = (col("n_ngrams") - col("n_private")) / (
        col("n_ngrams") + col("n_private")
    )
    twins = keyed_sets.join(stage(twin_groups.filter(col("n_sets") > 1)), _FAMILY)
    return stage(
        twins.select("doc_id", "head", "n_family", similarity.alias("twin_similarity"))
    )


def collapse_twins(ngram_sets: DataFrame, twins: DataFrame) -> DataFrame:
    """Collapse each twin group to its representative, setting ``n_copies`` to the group's row count."""
    representatives = ngram_sets.join(twins, "doc_id", "left").filter(
        coalesce("head", "doc_id") == col("doc_id")
    )
    return stage(
        representatives.withColumn("n_copies", coalesce("n_family", "n_copies")).select(
            *ngram_sets.columns
        )
    )


def _private_ngrams(docs: DataFrame, n: int) -> DataFrame:
    """Return each ``ngram`` that appears in exactly one row of ``docs``, with that row's ``doc_id``."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            ngram_sets = NgramSets.of(batch["text"], n)
            ngrams, first_indices, n_sets = np.unique(
                ngram_sets.values.view(np.int64), return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"].take(
                np.searchsorted(ngram_sets.bounds, first_indices, "right") - 1
            )
            yield pa.record_batch(
                {"ngram": ngrams, "doc_id": doc_ids, "n_sets": n_sets}
            )

    by_ngram = docs.mapInArrow(
        count_ngrams, "ngram long, doc_id long, n_sets long"
    ).groupBy("ngram")
    doc_frequencies = by_ngram.agg(
        F.min("doc_id").alias("doc_id"), F.sum("n_sets").alias("n_sets")
    )
    return doc_frequencies.filter(col("n_sets") == 1)
