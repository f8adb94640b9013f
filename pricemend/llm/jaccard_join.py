"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. A single pass computes each document's n-gram set fingerprint and one hash per band. Documents with
   identical sets are deduplicated, keeping the smallest id.
2. Only ids and band hashes are shuffled. Buckets with identical members are deduplicated, keeping the first.
   In large buckets, sets that differ only in n-grams unique to them are also collapsed (see ``twins``), and
   heavily overlapping buckets are merged into clusters (see ``crowds``).
3. The remaining members' texts are grouped into tiles of bounded size, where their full n-gram sets
   are compared. A large bucket is split into blocks, and each pair of blocks forms a tile. A candidate pair
   counts only in its first matching band, so it is verified once and never materialized as a row.
4. Tiles emit per-document link counts and a spanning forest, whose connected components are the classes.

Bucket size is not capped. Computing the classes and link counts of a dense cluster is linear in its size,
because texts already known to be linked are not compared. Only the nearest neighbors of ``n`` near-duplicates,
or the links of a sparse cluster, take ``n * n / 2`` comparisons, run as matrix products across the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from pricemend.llm.batches import (
    Batches,
    matrix_to_lists,
    run_offsets,
    rebatch_by_text_size,
    to_binary,
    rebatch_on_key_boundaries,
)
from pricemend.llm.components import connected_components
from pricemend.llm.crowds import CLUSTER_BAND, find_clique_links, assign_clusters
from pricemend.llm.frames import (
    broadcast_ids,
    filter_by_ids,
    select_ids_and_texts,
    require_one_text_per_id,
    stage,
)
from pricemend.llm.hot_keys import skew_aware_join
from pricemend.llm.minhash import JoinSettings, NgramSets, Tile
from pricemend.llm.twins import find_twins, collapse_twins
from pricemend.sources.workspace import new_scratch_path, scratch_scope

_LINK_COLUMNS = {
    "doc_id": "long",
    "n_links": "long",
    "root": "long",
    "nearest_id": "long",
    "similarity": "double",
}


def find_similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``nearest_id`` and ``similarity`` for each row of ``docs``.

    ``class_id`` is the smallest id in the document's connected component, and ``n_links`` is the number of
    other rows it is linked to, including exact duplicates. ``nearest_id`` is the most similar linked
    document with a different n-gram set (ties broken by smallest id), or null if there is none.

    A text of fewer than ``n`` words is a single n-gram, so it is linked only to its duplicates; null and
    blank texts are duplicates of each other. Repeated rows also count as duplicates, but different n-gram
    sets under the same id raise a ``ValueError``. A row with a null id is not compared, and gets a null class
    and no links. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_classes(docs, settings, _find_all_links)


def count_links(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Like ``find_similarity_classes``, but omit the nearest neighbor to avoid comparing dense clusters pairwise."""
    return _assign_classes(docs, settings, _count_links_with_cliques).select(
        "doc_id", "class_id", "n_links"
    )


def deduplicate_by_similarity(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per class, the one with the smallest id, with all its columns. Rows with a null id are kept."""
    classes = _assign_classes(docs, settings, _find_connecting_links)
    is_canonical = col("doc_id") == col("class_id")
    duplicate_ids = stage(
        classes.filter(is_canonical & (col("n_links") > 0))
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    ids_to_drop = (
        classes.filter(~is_canonical)
        .select("doc_id")
        .union(duplicate_ids.select("doc_id"))
    )
    unique_docs = filter_by_ids(docs, ids_to_drop, keep=False)
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, duplicate_ids, keep=True).dropDuplicates(["doc_id"])
    )


def _assign_classes(
    docs: DataFrame, settings: JoinSettings, find_links: Callable[..., DataFrame]
) -> DataFrame:
    """Compute the ``find_similarity_classes`` columns, which are only as complete as the links from ``find_links``."""
    spark = docs.sparkSession
    docs = select_ids_and_texts(docs)
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        sketches = stage(_compute_sketches(docs, settings))
        valid_sketches = sketches.filter(isnotnull("doc_id"))
        require_one_text_per_id(valid_sketches)
        sets = stage(_distinct_sets(valid_sketches))
        representatives, members = sets, _bucket_members(sets, settings)
        twins = find_twins(docs, sets, members, settings.n)
        if not twins.isEmpty():
            representatives = collapse_twins(sets, twins)
            members = _bucket_members(representatives, settings)
        links = find_links(
            docs,
            representatives,
            _unresolved_bucket_members(assign_clusters(members), settings),
            settings,
        )
        classes = stage(_build_classes(sets, twins, links, settings.threshold))
        doc_classes = (
            valid_sketches.select("doc_id", "fingerprint")
            .join(classes, "fingerprint")
            .drop("fingerprint")
        )
        null_id_rows = sketches.filter(isnull("doc_id")).select(
            "doc_id", lit(0).alias("n_links")
        )
        return stage(
            doc_classes.unionByName(null_id_rows, allowMissingColumns=True), output_path
        )


def _find_all_links(
    docs: DataFrame, sets: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find all links by comparing every pair of blocks in each bucket."""
    return stage(_verify(_build_tiles(docs, sets, _plan_all_pairs(members)), settings))


def _count_links_with_cliques(
    docs: DataFrame, sets: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Count the links within the cliques of large clusters, and compare all other pairs."""
    is_large = col("n_blocks") > 1
    large_clusters = members.filter(is_large & (col("band") == CLUSTER_BAND))
    if large_clusters.isEmpty():
        return _find_all_links(docs, sets, members, settings)
    cliques = find_clique_links(
        _with_texts(
            large_clusters.withColumn("block", _block_id("n_blocks")), docs, sets
        ),
        settings,
    )
    cross_class_plan = _plan_cross_class_pairs(
        _with_roots(members.filter(is_large), cliques), settings
    )
    tiles = _build_tiles(
        docs,
        sets,
        cross_class_plan.unionByName(_plan_all_pairs(members.filter(~is_large))),
    )
    return stage(
        _verify(tiles, settings).unionByName(cliques, allowMissingColumns=True)
    )


def _find_connecting_links(
    docs: DataFrame, sets: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find enough links to produce the same connected components as ``_find_all_links``.

    Every block of a bucket is compared with its first block, which connects a group of near-duplicates. After that,
    only texts outside the bucket's largest class can add connections, so they are compared with the whole bucket.
    """
    block = _block_id("n_blocks")
    n_compared_blocks = when(block == 0, col("n_blocks")).otherwise(1)
    links = stage(
        _verify(
            _build_tiles(docs, sets, _assign_blocks(members, block, n_compared_blocks)),
            settings,
        )
    )
    large_buckets = members.filter(col("n_blocks") > 1)
    if large_buckets.isEmpty():
        return links

    roots = connected_components(links.select("doc_id", "root")).toDF("doc_id", "root")
    links = _with_roots(links, roots)
    cross_class_plan = _plan_cross_class_pairs(
        _with_roots(large_buckets, roots), settings
    )
    if cross_class_plan.isEmpty():
        return links
    return links.unionByName(
        stage(_verify(_build_tiles(docs, sets, cross_class_plan), settings))
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Look up the ``root`` of each ``doc_id``, defaulting to the id itself if it is missing from ``roots``."""
    joined = df.drop("root").join(roots.select("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("root", coalesce("root", "doc_id"))


def _assign_blocks(
    members: DataFrame, block: Column, n_compared_blocks: Column
) -> DataFrame:
    """Give each member a ``place`` that pairs its ``block`` with the bucket's first ``n_compared_blocks`` blocks."""
    assignment = struct("band", block.alias("block"), n_compared_blocks.alias("n_met"))
    return members.select("doc_id", "crowd", assignment.alias("place"))


def _plan_all_pairs(members: DataFrame) -> DataFrame:
    return _assign_blocks(members, _block_id("n_blocks"), col("n_blocks"))


def _plan_cross_class_pairs(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign blocks to compare all pairs in a bucket, except those that share its most common ``root``."""
    members = stage(members)
    is_outside = col("root") != col("largest_root")
    n_outer = col("n_outer")
    block = when(is_outside, _block_id("n_outer")).otherwise(
        n_outer + _block_id("n_inner")
    )
    n_compared_blocks = when(is_outside, n_outer + col("n_inner")).otherwise(n_outer)
    joined = skew_aware_join(
        members.drop("n_texts"),
        stage(_find_multi_root_buckets(members, settings)),
        "bucket",
        "n_texts",
    )
    return _assign_blocks(joined, block, n_compared_blocks)


def _find_multi_root_buckets(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each multi-root bucket with its ``largest_root`` and the block counts inside and outside that class."""
    classes = members.groupBy("bucket", "root").agg(
        count("*").alias("n_texts"), F.sum("n_ngrams").alias("n_ngrams")
    )
    largest = F.max(struct("n_texts", "n_ngrams", "root"))
    outside_totals = (
        F.sum("n_texts") - largest["n_texts"],
        F.sum("n_ngrams") - largest["n_ngrams"],
    )
    buckets = classes.groupBy("bucket").agg(
        F.sum("n_texts").alias("n_texts"),
        largest["root"].alias("largest_root"),
        _n_blocks(largest["n_texts"], largest["n_ngrams"], settings).alias("n_inner"),
        _n_blocks(*outside_totals, settings).alias("n_outer"),
    )
    return buckets.filter(col("n_outer") > 0)


def _n_blocks(n_texts: Column, n_ngrams: Column, settings: JoinSettings) -> Column:
    fill_ratio = greatest(
        n_texts / settings.block_texts, n_ngrams / settings.block_ngrams
    )
    return least(ceil(fill_ratio), n_texts).cast("int")


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_blocks_col)).cast("int")


def _compute_sketches(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    n_bands, rows_per_band = settings.banding()

    def sketch_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            sets = NgramSets.of(batch["text"], settings.n)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": to_binary(
                        sets.fingerprints().ravel(), 2 * np.arange(len(batch) + 1)
                    ),
                    "digest": sets.digests(),
                    "n_ngrams": sets.sizes(),
                    "bands": matrix_to_lists(
                        sets.band_hashes(n_bands, rows_per_band, settings.seed).view(
                            np.int64
                        )
                    ),
                }
            )

    return docs.mapInArrow(
        sketch_partition,
        "doc_id long, fingerprint binary, digest long, n_ngrams long, bands array<long>",
    )


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("fingerprint", "digest", "n_ngrams", "bands").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_copies")
    )


def _bucket_members(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per set and shared ``bucket``, with its ``band`` and the bucket's ``n_blocks``."""
    entries = sets.select(
        "doc_id", "n_ngrams", posexplode("bands").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("band").alias("band"),
        count("*").alias("n_texts"),
        F.sum("n_ngrams").alias("n_ngrams"),
        F.min("doc_id").alias("first_id"),
        bit_xor(xxhash64("doc_id")).alias("id_digest"),
    )
    n_blocks = _n_blocks(col("n_texts"), col("n_ngrams"), settings).alias("n_blocks")
    by_membership = buckets.filter(col("n_texts") > 1).groupBy(
        "first_id", "id_digest", "n_texts", n_blocks
    )
    distinct_buckets = stage(
        by_membership.agg(min_by("bucket", "band").alias("bucket")).drop(
            "first_id", "id_digest"
        )
    )
    return stage(skew_aware_join(entries, distinct_buckets, "bucket", "n_texts"))


def _unresolved_bucket_members(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Like ``_bucket_members``, but only for clusters and for buckets not contained in a single cluster."""
    buckets = members.groupBy("bucket").agg(
        count("*").alias("n_texts"),
        _n_blocks(count("*"), F.sum("n_ngrams"), settings).alias("n_blocks"),
        ((F.min("band") == CLUSTER_BAND) | (F.min("crowd") != F.max("crowd"))).alias(
            "is_open"
        ),
    )
    unresolved_buckets = stage(
        buckets.filter("is_open AND n_texts > 1").drop("is_open")
    )
    return stage(skew_aware_join(members, unresolved_buckets, "bucket", "n_texts"))


def _with_texts(df: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join ``text``, ``n_copies`` and ``bands`` onto ``df``, which must be staged and unique on ``doc_id``."""
    texts = docs.join(
        broadcast_ids(df.select("doc_id")), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return texts.join(df, "doc_id").join(
        sets.select("doc_id", "n_copies", "bands"), "doc_id"
    )


def _build_tiles(docs: DataFrame, sets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per text and tile. ``side`` is -1 or 1, or 0 when a block is compared with itself."""
    doc_assignments = stage(
        assignments.groupBy("doc_id", "crowd").agg(
            collect_list("place").alias("places")
        )
    )
    texts = _with_texts(doc_assignments, docs, sets).select("*", inline("places"))
    band = col("band")
    bucket = coalesce(get("bands", band), "crowd")
    return texts.withColumn(
        "other", explode(sequence(lit(0), col("n_met") - 1))
    ).select(
        xxhash64(bucket, least("block", "other"), greatest("block", "other")).alias(
            "tile"
        ),
        signum(col("block") - col("other")).cast("int").alias("side"),
        when(band == CLUSTER_BAND, col("bands"))
        .otherwise(array(bucket))
        .alias("own_bands"),
        F.slice(concat(array("crowd"), "bands"), 1, band + 1).alias("earlier_bands"),
        "doc_id",
        "n_copies",
        "text",
    )


def _verify(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify candidate pairs and return each linked text's link count, nearest neighbor and root per tile."""

    def verify_partition(batches: Batches) -> Batches:
        for batch in rebatch_on_key_boundaries(rebatch_by_text_size(batches), "tile"):
            sets = NgramSets.of(batch["text"], settings.n)
            ids, n_copies, sides = (
                batch[name].to_numpy() for name in ("doc_id", "n_copies", "side")
            )
            bands = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("own_bands", "earlier_bands")
            ]
            summaries = []
            for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
                rows = np.arange(start, end)
                own_bands, earlier_bands = (np.stack(column[rows]) for column in bands)
                summaries += Tile.verify(
                    sets,
                    rows,
                    sides[rows],
                    own_bands,
                    earlier_bands,
                    settings.threshold,
                ).summaries(n_copies)
            row, n_links, root, nearest, similarity = map(
                np.concatenate, zip(*summaries)
            )
            yield pa.record_batch(
                [ids[row], n_links, ids[root], ids[nearest], similarity],
                list(_LINK_COLUMNS),
            )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _LINK_COLUMNS.items())
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(verify_partition, schema)
    )


def _build_classes(
    sets: DataFrame, twins: DataFrame, links: DataFrame, threshold: float
) -> DataFrame:
    """Build the result per ``fingerprint`` from its representative's links and any twins that meet the threshold."""

    def neighbor_sort_key(id_col: str, similarity_col: str) -> Column:
        return struct(
            (-col(similarity_col)).alias("negated"), col(id_col).alias("id")
        ).alias("best")

    is_similar = col("twin_similarity") >= threshold
    external_links = links.select(
        col("doc_id").alias("head"),
        "n_links",
        neighbor_sort_key("nearest_id", "similarity"),
    )
    twin_links = twins.filter(is_similar & (col("doc_id") != col("head")))
    twin_links = twin_links.select(
        "head", lit(0).alias("n_links"), neighbor_sort_key("doc_id", "twin_similarity")
    )
    totals = external_links.unionByName(twin_links).groupBy("head")
    totals = totals.agg(F.sum("n_links").alias("n_links"), F.min("best").alias("best"))
    roots = connected_components(links.select("doc_id", "root")).toDF("head", "root")

    nearest = least(
        "best",
        when(
            is_similar & (col("doc_id") != col("head")),
            neighbor_sort_key("head", "twin_similarity"),
        ),
    )
    group_size = when(is_similar, col("n_family")).otherwise(col("n_copies"))
    return (
        sets.join(twins, "doc_id", "left")
        .withColumn("head", coalesce("head", "doc_id"))
        .join(stage(totals.join(roots, "head", "left")), "head", "left")
        .select(
            "fingerprint",
            when(isnull("best"), col("doc_id"))
            .otherwise(coalesce("root", "head"))
            .alias("class_id"),
            (group_size - 1 + coalesce("n_links", lit(0))).alias("n_links"),
            nearest["id"].alias("nearest_id"),
            (-nearest["negated"]).alias("similarity"),
        )
    )
