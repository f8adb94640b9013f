"""Count WordPiece tokens in linear time without materializing them.

Greedy longest-match tokenization backtracks and rescans characters whenever a long piece fails to match.
Here the result of backtracking is precomputed for each node of the vocabulary trie (Song et al., 2021): its
failure link is the node where matching resumes, and its pop count is the number of tokens emitted on the way.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricemend.llm.batches import Batches, rebatch_by_text_size
from pricemend.llm.frames import select_ids_and_texts
from pricemend.llm.words import segment_sums

UNKNOWN = -1

_ROOT = 0
# The automaton runs once per distinct word in each text chunk of this size.
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class PieceAutomaton:
    """A byte-level trie: ``edges[node << 8 | byte]`` is the next node. A None failure link means matching fails."""

    edges: dict[int, int]
    links: list[int | None]
    pops: list[int]

    @classmethod
    def build(cls, pieces: Iterable[bytes]) -> PieceAutomaton:
        """Build the automaton from a vocabulary whose word-initial pieces are prefixed with a space."""
        pieces = set(pieces)
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        nodes = {b"": _ROOT}
        edges = {}
        links = [None]
        pops = [0]
        # Failure links point to shorter prefixes, so processing by length builds each node's dependencies first.
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            parent, byte = nodes[prefix[:-1]], prefix[-1]
            nodes[prefix] = edges[parent << 8 | byte] = len(links)
            link, pop_count = _ROOT, 1
            if prefix not in pieces:
                fallback, pop_count = links[parent], pops[parent]
                while fallback is not None and fallback << 8 | byte not in edges:
                    fallback, pop_count = links[fallback], pop_count + pops[fallback]
                link = None if fallback is None else edges[fallback << 8 | byte]
            links.append(link)
            pops.append(pop_count)
        return cls(edges, links, pops)

    def count(self, word: bytes) -> int:
        """Return the greedy longest-match token count for ``word``, or ``UNKNOWN`` if it cannot be tokenized."""
        get_next_node = self.edges.get
        links = self.links
        pops = self.pops
        node, n_tokens = _ROOT, 0
        for byte in b" " + word:
            while (next_node := get_next_node(node << 8 | byte)) is None:
                node, n_tokens = links[node], n_tokens + pops[node]
                if node is None:
                    return UNKNOWN
            node = next_node
        while node != _ROOT:
            node, n_tokens = links[node], n_tokens + pops[node]
            if node is None:
                return UNKNOWN
        return n_tokens


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row of ``docs``, without a shuffle.

    ``pieces`` is a vocabulary as returned by ``read_word_pieces``. A word that cannot be tokenized counts
    as one unknown token, and word length is unbounded. Null and blank texts have no tokens. Null
    ids and duplicate rows pass through, other columns are ignored, and empty input returns no rows.
    """
    automaton = PieceAutomaton.build(pieces)

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            word_lists = pc.ascii_split_whitespace(batch["text"])
            words = word_lists.flatten().dictionary_encode()
            offsets = word_lists.offsets.to_numpy()
            distinct_words = words.dictionary.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            # Leading or trailing whitespace produces an empty string, which must not count as a word.
            token_counts = np.array(
                [automaton.count(word) if word else 0 for word in distinct_words],
                np.int32,
            )
            token_counts = token_counts[words.indices.to_numpy()]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": segment_sums(token_counts != 0, offsets),
                    "n_tokens": segment_sums(
                        np.where(token_counts == UNKNOWN, 1, token_counts), offsets
                    ),
                    "n_unknown": segment_sums(token_counts == UNKNOWN, offsets),
                }
            )

    return select_ids_and_texts(docs).mapInArrow(
        count_partition_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )
