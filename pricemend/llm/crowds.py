"""Cluster near duplicates to keep the cost of the Jaccard join linear in the size of each group.

A group of near duplicates fills one LSH bucket per band with mostly the same texts. These buckets are merged
into one *cluster* (the ``crowd`` column), so its texts are shuffled once instead of once per band.

The core of a large cluster is the set of n-grams shared by most members. Two sets that are both close enough
to the core are guaranteed to meet the similarity threshold. Such members therefore form a *clique*: each is
verified once, on its full n-gram set, and linked to all the others without pairwise comparisons.

Neither optimization changes which pairs are linked. Unresolved pairs are compared in their first shared bucket.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricemend.llm.batches import Batches, group_batches_by_key
from pricemend.llm.frames import stage
from pricemend.llm.hot_keys import skew_aware_join
from pricemend.llm.minhash import JoinSettings, NgramSets

# Clusters are represented as buckets in a dedicated band that sorts before all others.
CLUSTER_BAND = -1

_MIN_OVERLAP = 0.25
# Approximate number of members sampled to compute a core. Any core yields the same links,
# but a representative one minimizes pairwise comparisons.
_CORE_SAMPLE_SIZE = 16


def assign_clusters(members: DataFrame) -> DataFrame:
    """Add a cluster id (``crowd``) to bucket ``members``, plus one row per member in the cluster's own bucket.

    A set's primary bucket (``home``) is its largest bucket. Each primary bucket, with the sets assigned to it,
    merges into the largest bucket that is primary for at least a quarter of its members, if there is one.
    This prevents outliers from splitting a cluster or chaining two clusters together.
    """
    primary_buckets = stage(
        members.groupBy("doc_id", "n_ngrams").agg(
            F.max(struct("n_texts", "bucket")).alias("home")
        )
    )
    overlaps = (
        members.join(primary_buckets.select("doc_id", "home"), "doc_id")
        .groupBy("bucket", "n_texts", "home")
        .count()
    )
    target_bucket = F.max(
        when(col("count") >= col("n_texts") * _MIN_OVERLAP, col("home"))
    )["bucket"]
    bucket_clusters = stage(
        overlaps.groupBy("bucket", "n_texts").agg(
            xxhash64(coalesce(target_bucket, "bucket")).alias("crowd")
        )
    )
    doc_clusters = skew_aware_join(
        primary_buckets.select("doc_id", "n_ngrams", "home.bucket"),
        bucket_clusters,
        "bucket",
        "n_texts",
    )
    bucket_members = members.select("doc_id", "n_ngrams", "band", "bucket").join(
        doc_clusters.select("doc_id", "crowd"), "doc_id"
    )
    cluster_members = doc_clusters.selectExpr(
        "doc_id", "n_ngrams", f"{CLUSTER_BAND} AS band", "crowd AS bucket", "crowd"
    )
    return stage(bucket_members.unionByName(cluster_members))


def find_clique_links(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each clique member's ``doc_id``, its ``n_links`` in the clique and the clique's smallest id as ``root``.

    ``members`` has each member's ``text``, ``n_copies``, ``crowd`` and ``block``, and the cluster's ``n_texts`` and
    ``n_blocks``. Sampled members (``votes``) are replicated to every block, so all blocks compute the same core.
    """

    def filter_clique_members(batches: Batches) -> Batches:
        for _, tile_batches in group_batches_by_key(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            closeness = NgramSets.of(tile["text"], settings.n).closeness(
                tile["votes"].to_numpy(zero_copy_only=False)
            )
            yield tile.select(["doc_id", "n_copies", "crowd"]).filter(
                closeness >= settings.threshold
            )

    with_sample_flag = members.withColumn(
        "votes", pmod(xxhash64("doc_id", "crowd"), "n_texts") < _CORE_SAMPLE_SIZE
    )
    target_blocks = when(col("votes"), sequence(lit(0), col("n_blocks") - 1)).otherwise(
        array("block")
    )
    tiles = with_sample_flag.withColumn("block", explode(target_blocks)).select(
        xxhash64("crowd", "block").alias("tile"),
        "votes",
        "doc_id",
        "n_copies",
        "crowd",
        "text",
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    clique_members = stage(
        sorted_tiles.mapInArrow(
            filter_clique_members, "doc_id long, n_copies long, crowd long"
        ).distinct()
    )
    cliques = clique_members.groupBy("crowd").agg(
        F.min("doc_id").alias("root"),
        count("*").alias("n_sets"),
        F.sum("n_copies").alias("n_rows"),
    )
    linked_members = skew_aware_join(
        clique_members, stage(cliques.filter(col("n_sets") > 1)), "crowd", "n_sets"
    )
    return linked_members.selectExpr("doc_id", "n_rows - n_copies AS n_links", "root")
