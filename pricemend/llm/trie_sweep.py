"""Build trie nodes from one sorted container of a burst trie."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

# The last SIZE_BYTES of a turn id encode the length of its text in code points.
TURN_BYTES, SIZE_BYTES = 16, 4


@dataclass
class _TrieNode:
    turn: bytes
    parent: _TrieNode | None
    depth: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)


def build_subtrie(
    root_id: int, depth: int, entries: Iterable[tuple[bytes, int]]
) -> Iterator[tuple]:
    """Yield the nodes below the root (``root_id``, ``depth``), given sorted (suffix, conversation id) ``entries``.

    In sorted order, no earlier suffix shares a longer prefix with the current one than its predecessor does.
    Only the predecessor's path needs to be tracked, and each turn is visited once.
    """
    root = _TrieNode(b"", None, depth, root_id)
    nodes, path = [], [root]
    for suffix, conv_id in entries:
        for level, start in enumerate(range(0, len(suffix), TURN_BYTES), 1):
            turn = suffix[start : start + TURN_BYTES]
            if level == len(path) or path[level].turn != turn:
                nodes.append(_TrieNode(turn, path[level - 1], depth + level, conv_id))
                path[level:] = nodes[-1:]
            path[level].n_convs += 1
            path[level].conv_id = min(path[level].conv_id, conv_id)
        path[len(suffix) // TURN_BYTES].ends.append(conv_id)

    for node in reversed(nodes):
        parent, n_leaves = node.parent, node.n_leaves or 1
        saved_tokens = node.saved_tokens + (node.n_convs - 1) * int.from_bytes(
            node.turn[-SIZE_BYTES:], "big"
        )
        parent.n_children += 1
        parent.n_leaves += n_leaves
        parent.saved_tokens += saved_tokens
        counts = node.n_convs, node.n_children, n_leaves, saved_tokens
        yield node.conv_id, node.depth, parent.conv_id, *counts, node.ends, parent is root
