"""Join seeds on their k-mer without generating all pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    when,
)

from pricemend.llm.batches import (
    CHUNK_BYTES,
    Batches,
    group_batches_by_key,
    from_binary,
    run_offsets,
    rebatch_by_text_size,
    to_binary,
)
from pricemend.llm.chaining import PassageSettings, find_seeds
from pricemend.llm.frames import get_shuffle_partitions, stage
from pricemend.llm.hot_keys import skew_aware_join
from pricemend.llm.words import Words, mix64
from pricemend.sources.workspace import new_scratch_path, scratch_scope

# A task holds the seeds for this much text at a time. They use about twice as much memory as the text.
_TEXT_BYTES_PER_BATCH = 1 << 24

_SEED_SCHEMA = "kmer long, flanks long, start int, length int, doc_id long"
_SEED_FIELDS = {
    "kmer": "<i8",
    "flanks": "<i8",
    "start": "<i4",
    "length": "<i4",
    "doc_id": "<i8",
}
_PACKED_SEED = np.dtype([*_SEED_FIELDS.items(), ("recurs", "?")])


def find_recurring_seeds(
    docs: DataFrame, n_bytes: int, settings: PassageSettings
) -> DataFrame:
    """Return the position, ``length`` and ``flanks`` of each seed whose ``kmer`` recurs in the ``n_bytes`` of text.

    Consecutive seeds in a document that are spaced as closely as in a verbatim copy share an ``unbroken`` run id.
    A seed is ``in_passage`` if its run of recurring seeds, with gaps of at most ``max_gap``, spans ``min_words``.
    """
    spark = docs.sparkSession
    result_path = new_scratch_path(spark)
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    end = col("start") + col("length")
    gap = col("start") - F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gaps = {"unbroken": settings.window - settings.k, "stretch": settings.max_gap}
    run_ids = {
        name: count_if(col("gap") > limit).over(doc_window)
        for name, limit in max_gaps.items()
    }
    run_window = Window.partitionBy("doc_id", "stretch")
    in_passage = (
        F.max(end).over(run_window) - F.min("start").over(run_window)
        >= settings.min_words
    )
    with scratch_scope(spark):
        seeds = (
            stage(_drop_singleton_seeds(docs, n_bytes, settings))
            .withColumn("gap", gap)
            .withColumns(run_ids)
        )
        return stage(
            seeds.withColumn("in_passage", in_passage).drop("gap", "stretch"),
            result_path,
        )


def match_seeds(seeds: DataFrame) -> DataFrame:
    """Match each seed from ``find_recurring_seeds`` to its k-mer's first occurrence and first ``in_passage`` one.

    The latter handles a first occurrence that is only a fragment of what two later texts share. The earlier side
    of a match is its source. Returns the id, start and flanks of both sides, and the ``length`` of the later one.
    """
    occurrence = struct("doc_id", "start", "length", "flanks")
    first = F.min(occurrence)
    first_in_passage = F.min(when(col("in_passage"), occurrence))
    first_occurrences = seeds.groupBy("kmer").agg(
        first.alias("first"),
        when(first_in_passage != first, first_in_passage).alias("second"),
        count("*").alias("n"),
    )
    partner = explode(array("first", "second")).alias("partner")
    pairs = (
        skew_aware_join(seeds, stage(first_occurrences), "kmer", "n")
        .select(occurrence.alias("own"), partner)
        .filter("own != partner")
    )
    return pairs.selectExpr(
        "greatest(own, partner) AS later", "least(own, partner) AS source"
    ).selectExpr(
        "later.*",
        "source.doc_id AS source_id",
        "source.start AS source_start",
        "source.flanks AS source_flanks",
    )


def match_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Join each occurrence of a recurring ``kmer`` to its first occurrence, ordered by ``doc_id`` and ``start``.

    Returns ``doc_id``, ``source_id``, ``start``, ``source_start`` and ``length``. A first occurrence matches itself.
    """
    seeds = stage(seeds)
    # Encode (doc_id, start) as a single number so Spark can use hash aggregation for this large groupBy.
    position = col("doc_id").cast("decimal(19, 0)") * 2**31 + col("start")
    first_occurrences = seeds.groupBy("kmer").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    start = pmod("first", lit(2**31))
    sources = stage(
        first_occurrences.filter(col("n") > 1).select(
            "kmer",
            ((col("first") - start) / 2**31).cast("long").alias("source_id"),
            start.cast("int").alias("source_start"),
        )
    )
    return seeds.join(sources, "kmer").select(
        "doc_id", "source_id", "start", "source_start", "length"
    )


def _drop_singleton_seeds(
    docs: DataFrame, n_bytes: int, settings: PassageSettings
) -> DataFrame:
    """Return the seeds whose k-mer recurs. Most are unique, so seeds are shuffled as packed binary rather than rows.

    Within a batch, one seed per k-mer goes to that k-mer's bucket. The rest are already known to recur
    and are salted across all buckets to prevent skew from hot k-mers.
    """
    spark = docs.sparkSession
    n_buckets = max(
        math.ceil(n_bytes / _TEXT_BYTES_PER_BATCH),
        spark.sparkContext.defaultParallelism,
    )
    n_partitions = min(n_buckets, get_shuffle_partitions(spark))

    def pack_by_bucket(batches: Batches) -> Batches:
        for seeds in _iter_seed_batches(batches, settings):
            seeds["recurs"], is_extra_copy = _duplicate_masks(seeds["kmer"])
            salt = mix64((seeds["doc_id"] + seeds["start"]).view(np.uint64)).view(
                np.int64
            )
            buckets = ((seeds["kmer"] + salt * is_extra_copy) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            offsets = run_offsets(buckets[order])
            bucket_ids = buckets[order[offsets[:-1]]].astype(np.int32)
            yield pa.record_batch(
                {"bucket": bucket_ids, "seeds": to_binary(seeds.take(order), offsets)}
            )

    def filter_recurring(batches: Batches) -> Batches:
        for _, parts in group_batches_by_key(batches, "bucket"):
            seeds = np.concatenate(
                [from_binary(part["seeds"], np.uint8)[0] for part in parts]
            ).view(_PACKED_SEED)
            recurring_seeds = seeds.compress(
                seeds["recurs"] | _duplicate_masks(seeds["kmer"])[0]
            )
            yield pa.record_batch(
                {name: recurring_seeds[name].copy() for name in _SEED_FIELDS}
            )

    # Sort for determinism, so a retried task assigns every seed to the same bucket.
    packed_seeds = docs.sortWithinPartitions("doc_id").mapInArrow(
        pack_by_bucket, "bucket int, seeds binary"
    )
    partitioned = packed_seeds.repartitionById(
        n_partitions, col("bucket") % n_partitions
    ).sortWithinPartitions("bucket")
    return partitioned.mapInArrow(filter_recurring, _SEED_SCHEMA)


def _iter_seed_batches(
    batches: Batches, settings: PassageSettings
) -> Iterator[np.ndarray]:
    """Yield packed seeds for about ``_TEXT_BYTES_PER_BATCH`` of text at a time, without splitting documents."""

    def extract_seeds(batch: pa.RecordBatch) -> np.ndarray:
        row_idx, start, length, kmer, flanks = find_seeds(
            Words.of(batch["text"]), settings
        )
        seeds = np.zeros(len(row_idx), _PACKED_SEED)
        seeds["kmer"], seeds["flanks"], seeds["doc_id"] = (
            kmer.view(np.int64),
            flanks,
            batch["doc_id"].to_numpy()[row_idx],
        )
        seeds["start"], seeds["length"] = start, length
        return seeds.view(np.uint8)

    chunks = map(extract_seeds, rebatch_by_text_size(batches))
    while batch_chunks := list(islice(chunks, _TEXT_BYTES_PER_BATCH // CHUNK_BYTES)):
        yield np.concatenate(batch_chunks).view(_PACKED_SEED)


def _duplicate_masks(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over ``kmers``: all occurrences of each duplicated value, and all but one of them."""
    order = np.argsort(kmers)
    has_next, has_previous = np.zeros((2, len(kmers)), bool)
    has_next[order[:-1]] = has_previous[order[1:]] = np.diff(kmers[order]) == 0
    return has_next | has_previous, has_previous
