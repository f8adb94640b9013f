"""Prefix trie over conversation turns, built as a burst trie (Heinz, Zobel and Williams, 2002).

It measures how much text prefix caching, or training on trees instead of single conversations, would save.

1. Encode each conversation as a sequence of 16-byte turn ids, so no text is shuffled.
2. A *head* is a node whose conversations are grouped into *containers* by their next turn id, each stored as its
   remaining suffix. Initially the root is the only head. A container over the size limit bursts into a new head.
   The lookahead grows with each pass, so a long, widely shared prefix takes few passes.
3. Range-partition the containers, sort each one, and convert it to nodes in a single pass.
4. Aggregate the containers' totals up through the heads.

A node is keyed by ``conv_id``, the smallest id among its conversations, and ``depth``.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    isnotnull,
    least,
    length,
    lit,
    lpad,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from pricemend.llm.frames import stage
from pricemend.llm.hot_keys import skew_aware_join
from pricemend.llm.records import Records, map_records
from pricemend.llm.trie_sweep import SIZE_BYTES, TURN_BYTES, build_subtrie
from pricemend.sources.workspace import new_scratch_path, scratch_scope

CONTAINER_LIMIT = 256

NODE = ["conv_id", "depth"]
NODE_COLUMNS = [
    *NODE,
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]

_TOTALS = ("n_leaves", "saved_tokens")
_LOOKAHEAD_GROWTH, _MAX_LOOKAHEAD = 4, 256
_IDS_PER_PIECE = 1024


@dataclass(frozen=True)
class PrefixTrie:
    """A trie: ``nodes`` has the ``NODE_COLUMNS``, and ``ends`` maps each conversation (``member``) to its last node.

    ``n_convs`` counts the conversations that share a node. ``n_leaves`` counts the leaves of its subtree, including
    the node itself. ``saved_tokens`` sums text length in code points times ``n_convs - 1`` over that subtree.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join ``role`` and ``text`` onto the nodes (null for the root), so each shared turn appears once."""
        depth = (
            row_number()
            .over(Window.partitionBy("conv_id").orderBy(_turn_sort_key()))
            .cast("long")
        )
        numbered_turns = _normalize_turns(turns).select(
            "conv_id", depth.alias("depth"), "role", "text"
        )
        return self.nodes.join(numbered_turns, NODE, "left")

    def end_digests(self) -> DataFrame:
        """Return ``ends_sha256`` per terminal node: a hash of the sorted, comma-joined ids that end there.

        Id ranges are serialized in parallel. The chunks are then streamed into the hash in order, without buffering.
        """
        node_key = itemgetter(0, 1)

        def serialize_chunks(records: Records) -> Records:
            for key, rows in groupby(records, node_key):
                while members := [
                    member for *_, member in islice(rows, _IDS_PER_PIECE)
                ]:
                    yield *key, members[0], ",".join(map(str, members))

        def hash_chunks(records: Records) -> Records:
            for key, rows in groupby(records, node_key):
                digest = hashlib.sha256(next(rows)[-1].encode())
                for *_, ids in rows:
                    digest.update(f",{ids}".encode())
                yield *key, digest.hexdigest()

        sorted_ends = self.ends.repartitionByRange(
            *NODE, "member"
        ).sortWithinPartitions(*NODE, "member")
        chunks = map_records(
            sorted_ends,
            serialize_chunks,
            "conv_id long, depth long, first long, ids string",
        )
        sorted_chunks = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "first")
        return map_records(
            sorted_chunks, hash_chunks, "conv_id long, depth long, ends_sha256 string"
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    container_limit: int = CONTAINER_LIMIT,
) -> PrefixTrie:
    """Build the trie from ``turns``, which has ``conv_id``, ``role``, ``text`` and a ``turn`` of any orderable type.

    ``conversations`` may list additional ``conv_id`` values without turns, which end at the root.
    ``container_limit`` caps the suffixes per container and does not affect the result.

    A null ``turn`` sorts first, and ties are broken by role, then turn id. A null role or text is treated as empty,
    and text length is unlimited. Duplicate rows count as separate turns. Rows with a null ``conv_id`` and extra
    columns are ignored. With no conversations, the trie is empty and has no root.
    """
    spark = turns.sparkSession
    nodes_path = new_scratch_path(spark)
    ends_path = new_scratch_path(spark)
    with scratch_scope(spark):
        heads, suffixes = _burst_containers(
            stage(_turn_ids(turns, conversations)), container_limit
        )
        is_empty = length("suffix") == 0
        subtrie_nodes = stage(_sweep_containers(suffixes.filter(~is_empty)))
        nodes = _with_totals(heads, subtrie_nodes.filter("is_top")).unionByName(
            subtrie_nodes.select(NODE_COLUMNS)
        )
        head_ends = suffixes.filter(is_empty).selectExpr(
            "head_id AS conv_id", "depth", "conv_id AS member"
        )
        ends = head_ends.unionByName(
            subtrie_nodes.select(*NODE, explode("ends").alias("member"))
        )
        return PrefixTrie(stage(nodes, nodes_path), stage(ends, ends_path))


def _normalize_turns(turns: DataFrame) -> DataFrame:
    string_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    return turns.select(
        col("conv_id").cast("long").alias("conv_id"), "turn", *string_cols
    )


def _turn_sort_key() -> Column:
    """Return a turn's sort key. Its hex ``id`` is a digest of role and text, followed by the text length."""
    digest = sha2(concat_ws(":", length("role"), "role", "text"), 256).substr(
        1, 2 * (TURN_BYTES - SIZE_BYTES)
    )
    return struct(
        "turn",
        "role",
        concat(digest, lpad(F.hex(length("text")), 2 * SIZE_BYTES, "0")).alias("id"),
    )


def _turn_ids(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Concatenate the turn ids of each ``conv_id``, in order, into a binary ``suffix``."""
    df = _normalize_turns(turns).select("conv_id", _turn_sort_key().alias("turn"))
    if conversations is not None:
        df = df.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ids = sort_array(collect_list("turn"))["id"]
    return (
        df.filter(isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(unhex(array_join(ids, "")).alias("suffix"))
    )


def _burst_containers(encoded: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Return the heads, and each conversation's ``suffix`` below its deepest head (``head_id``, ``depth``).

    Each head has ``parent_conv_id``, ``n_convs`` and its own ``saved_tokens``, excluding descendants.
    """
    root = stage(
        encoded.selectExpr(
            "min(conv_id) AS conv_id",
            "0L AS depth",
            "count(*) AS n_convs",
            "0L AS saved_tokens",
        )
    )
    heads = [
        root.filter(col("n_convs") > 0).withColumn(
            "parent_conv_id", lit(None).cast("long")
        )
    ]
    finished = []
    pending = encoded.withColumns(
        {
            "head_id": lit(root.first().conv_id).cast("long"),
            "depth": lit(0).cast("long"),
        }
    )
    depth, lookahead = 0, 1
    while True:
        steps = _lookahead_containers(pending, lookahead)
        containers = steps.groupBy("container", "parent", "head_id", "step", "size")
        containers = containers.agg(
            F.min("conv_id").alias("first_id"), count("*").alias("n_convs")
        )
        oversized = stage(containers.filter(col("n_convs") > limit))
        max_step = oversized.agg(F.max("step")).first()[0] or 0
        if max_step:
            heads.append(_as_heads(oversized, depth))
            pending = stage(_advance_suffixes(pending, steps, oversized))
        if max_step < lookahead:
            return stage(reduce(DataFrame.unionByName, heads)), reduce(
                DataFrame.unionByName, finished, pending
            )
        depth = depth + lookahead
        lookahead = min(lookahead * _LOOKAHEAD_GROWTH, _MAX_LOOKAHEAD)
        finished.append(pending.filter(col("depth") < depth))
        pending = pending.filter(col("depth") == depth)


def _lookahead_containers(suffixes: DataFrame, lookahead: int) -> DataFrame:
    """Return each suffix's ``container`` at every lookahead ``step``, assuming all earlier containers burst."""

    def container_key(n_turns: Column) -> Column:
        head = concat(col("head_id").cast("string"), lit(":")).cast("binary")
        return unhex(
            sha2(concat(head, substring("suffix", 1, n_turns * TURN_BYTES)), 256)
        ).substr(1, 16)

    n_steps = least(length("suffix") / TURN_BYTES, lit(lookahead)).cast("int")
    step = col("step")
    size = conv(
        F.hex(substring("suffix", step * TURN_BYTES - SIZE_BYTES + 1, SIZE_BYTES)),
        16,
        10,
    ).cast("long")
    steps = suffixes.filter(n_steps > 0).withColumn(
        "step", explode(sequence(lit(1), n_steps))
    )
    keys = container_key(step).alias("container"), container_key(step - 1).alias(
        "parent"
    )
    return steps.select("conv_id", "head_id", step, size.alias("size"), *keys)


def _as_heads(oversized: DataFrame, depth: int) -> DataFrame:
    parents = oversized.selectExpr("container AS parent", "first_id AS parent_id")
    return oversized.join(parents, "parent", "left").selectExpr(
        "first_id AS conv_id",
        f"{depth}L + step AS depth",
        "coalesce(parent_id, head_id) AS parent_conv_id",
        "n_convs",
        "(n_convs - 1) * size AS saved_tokens",
    )


def _advance_suffixes(
    suffixes: DataFrame, steps: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Move each suffix below its deepest burst container. Relies on ``first_id`` never decreasing with depth."""
    burst_containers = oversized.select("container", "step", "first_id", "n_convs")
    burst_steps = skew_aware_join(
        steps.select("conv_id", "container"), burst_containers, "container", "n_convs"
    )
    deepest = burst_steps.groupBy("conv_id").agg(
        F.max("step").alias("step"), F.max("first_id").alias("first_id")
    )
    return suffixes.join(deepest, "conv_id", "left").selectExpr(
        "conv_id",
        f"substring(suffix, coalesce(step, 0) * {TURN_BYTES} + 1) AS suffix",
        "coalesce(first_id, head_id) AS head_id",
        "depth + coalesce(step, 0) AS depth",
    )


def _sweep_containers(suffixes: DataFrame) -> DataFrame:
    """Build each container's subtrie nodes with their ``ends``; ``is_top`` marks the subtrie root."""
    container_cols = ["head_id", "depth", "next_turn"]
    schema = ", ".join(
        [
            *(f"{name} long" for name in NODE_COLUMNS),
            "ends array<long>",
            "is_top boolean",
        ]
    )

    def build_nodes(records: Records) -> Records:
        for (head_id, depth, _), members in groupby(records, itemgetter(0, 1, 2)):
            yield from build_subtrie(head_id, depth, map(itemgetter(3, 4), members))

    keyed = suffixes.selectExpr(
        "head_id",
        "depth",
        f"left(suffix, {TURN_BYTES}) AS next_turn",
        "suffix",
        "conv_id",
    )
    partitioned = keyed.repartitionByRange(*container_cols).sortWithinPartitions(
        *container_cols, "suffix"
    )
    return map_records(partitioned, build_nodes, schema)


def _with_totals(heads: DataFrame, subtrie_roots: DataFrame) -> DataFrame:
    """Compute the heads' ``NODE_COLUMNS`` by pointer doubling: each pass doubles the levels the totals cover."""

    def sum_by_ancestor(
        children: DataFrame, ancestor_col: str, distance: int, *extra_aggs: Column
    ) -> DataFrame:
        grouped = children.groupBy(
            col(ancestor_col).alias("conv_id"), (col("depth") - distance).alias("depth")
        )
        return grouped.agg(
            *(F.sum(name).alias(f"more_{name}") for name in _TOTALS), *extra_aggs
        )

    def add_totals(nodes: DataFrame, descendant_totals: DataFrame) -> DataFrame:
        sums = {name: col(name) + coalesce(f"more_{name}", lit(0)) for name in _TOTALS}
        return nodes.join(descendant_totals, NODE, "left").withColumns(sums)

    children = subtrie_roots.unionByName(
        heads.select("parent_conv_id", "depth"), allowMissingColumns=True
    )
    child_totals = sum_by_ancestor(
        children, "parent_conv_id", 1, count("*").alias("n_children")
    )
    nodes = add_totals(heads.withColumn("n_leaves", lit(0)), child_totals).fillna(
        0, ["n_children"]
    )
    is_leaf = (col("n_children") == 0).cast("long")
    nodes = nodes.withColumns(
        {"n_leaves": col("n_leaves") + is_leaf, "above": col("parent_conv_id")}
    )
    max_depth = heads.agg(F.max("depth")).first()[0] or 0
    for distance in (1 << bit for bit in range(max_depth.bit_length())):
        nodes = stage(nodes.select(*NODE_COLUMNS, "above"))
        ancestors = nodes.selectExpr(
            "conv_id AS above", f"depth + {distance} AS depth", "above AS twice_above"
        )
        relinked = nodes.join(ancestors, ["above", "depth"], "left").withColumn(
            "above", col("twice_above")
        )
        nodes = add_totals(relinked, sum_by_ancestor(nodes, "above", distance))
    return nodes.select(NODE_COLUMNS)
