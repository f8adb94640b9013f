"""Test the burst trie against brute-force prefix enumeration. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from pricemend.llm import hot_keys, prefix_trie
from pricemend.llm.prefix_trie import NODE, build_trie
from pricemend.sources.workspace import create_local_df
from tests.helpers import values

SCHEMA = "conv_id long, turn long, role string, text string, depth string, suffix int"


def expected_trie_nodes(conversations):
    """Return the sorted trie nodes for a mapping from conversation ID to (role, text) turns.

    Each node includes a digest of the IDs of the conversations ending there, or None if there are none.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    rows = []
    internal_nodes = set(parents)
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_chars = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        counts = (
            len(ids),
            parents.count(prefix),
            sum(other not in internal_nodes for other in subtree),
            saved_chars,
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        digest = (
            hashlib.sha256(terminal_ids.encode()).hexdigest() if terminal_ids else None
        )
        rows.append(
            (
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                *counts,
                digest,
            )
        )
    return sorted(rows)


def make_turns(spark, rows):
    return create_local_df(spark, [(*row, "extra", 0) for row in rows], SCHEMA)


def collect_nodes_with_digests(trie):
    return sorted(
        map(tuple, trie.nodes.join(trie.end_digests(), NODE, "left").collect())
    )


@pytest.mark.parametrize("container_limit", [3, 1000])
def test_bursting_preserves_nodes_with_long_hot_prefix(
    spark, monkeypatch, container_limit
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_KEYS", 12)
    monkeypatch.setattr(prefix_trie, "_IDS_PER_PIECE", 7)
    rng = random.Random(0)
    hot_prefix = [("user", f"step {n} 😀") for n in range(25)]
    common_turns = [("user", "hi"), ("assistant", "hi"), ("user", "")]

    def make_conversation():
        return rng.choice(
            [hot_prefix, hot_prefix[: rng.randrange(25)], []]
        ) + rng.choices(common_turns, k=rng.choice([0, 0, 1, 4]))

    conversations = {
        conv_id: make_conversation() for conv_id in rng.sample(range(-999, 999), 300)
    }
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    conv_ids_df = create_local_df(spark, zip(conversations), "conv_id long")
    assert collect_nodes_with_digests(
        build_trie(make_turns(spark, rows), conv_ids_df, container_limit)
    ) == expected_trie_nodes(conversations)


def test_bursts_all_containers_over_limit(spark):
    rows = [
        (conv_id, n, "user", str(conv_id % 3**n))
        for conv_id in range(90)
        for n in range(5)
    ]
    heads_df, suffixes_df = prefix_trie._burst_containers(
        prefix_trie._turn_ids(make_turns(spark, rows), None), limit=9
    )
    assert heads_df.count() == 1 + 1 + 3 + 9 and set(values(suffixes_df, "depth")) == {
        3
    }


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 7, "b", long_text),
        (1, 7, "a", "x"),
        (1, None, None, None),
        (None, 0, "a", "ignored"),
    ]
    rows += [
        (2, 0, "", ""),
        (2, 1, "a", "x"),
        *[(2, 2, "b", long_text)] * 2,
        (3, 0, "", "ax"),
        (4, 0, "a", "x"),
    ]
    shared_prefix = [("", ""), ("a", "x"), ("b", long_text)]
    trie = build_trie(make_turns(spark, rows))
    expected = {
        1: shared_prefix,
        2: [*shared_prefix, ("b", long_text)],
        3: [("", "ax")],
        4: [("a", "x")],
    }
    assert collect_nodes_with_digests(trie) == expected_trie_nodes(expected)
    assert values(trie.with_turns(make_turns(spark, rows)), "text", order=NODE) == [
        None,
        "",
        "x",
        long_text,
        long_text,
        "ax",
        "x",
    ]


def test_empty_input_returns_no_nodes(spark):
    assert collect_nodes_with_digests(build_trie(make_turns(spark, []))) == []
