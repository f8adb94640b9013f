"""Executor-side passage deduplication: seeding, collinear chaining and alignment of word sequences.

A match is a run of ``length`` identical words at ``start`` in a text and at ``source_start`` in its source.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pricemend.llm.batches import run_offsets
from pricemend.llm.flanks import compute_flanks
from pricemend.llm.words import Words, shingles

# Number of consecutive matching words required to resume an alignment after an edit.
_RESUME_WORDS = 3
# With shorter k-mers, the first occurrence is too often a chance match in an unrelated text.
_MIN_SEED_WORDS = 5
_INTACT_SEEDS = 3
# A k-mer that repeats within this many words extends the same seed.
_MAX_PERIOD = 12


@dataclass(frozen=True)
class PassageSettings:
    """Passage matching settings.

    A passage has at least ``min_words`` words, with at least a ``min_identity`` fraction matching its source.
    Seeds are minimizers: the k-mer of ``k`` words with the smallest hash among ``window`` consecutive k-mers,
    so any ``k + window - 1`` matching words share a seed. A chain is penalized ``gap_cost`` per word skipped
    in either text. A passage never spans a gap of more than ``max_gap`` mismatched words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    gap_cost: float = 0.05
    max_gap: int = 16

    def __post_init__(self) -> None:
        if self.k < _MIN_SEED_WORDS:
            raise ValueError(
                "so short or so heavily edited a passage too rarely holds a seed"
            )

    @property
    def k(self) -> int:
        """The largest seed length at which the shortest, most edited passage has three expected intact seeds."""
        expected_seeds = {
            k: (self.min_words - k + 1) * 2 / k * self.min_identity**k
            for k in range(1, self.min_words)
        }
        return max(
            (k for k, n_seeds in expected_seeds.items() if n_seeds >= _INTACT_SEEDS),
            default=0,
        )

    @property
    def window(self) -> int:
        """The minimizer window size in k-mers, chosen for a seed density of ``2 / k``."""
        return self.k - 1


class Match(NamedTuple):
    """A run of identical words in a text and its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end position in the text."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """The exclusive end position in the source."""
        return self.source_start + self.length


def find_seeds(words: Words, settings: PassageSettings) -> tuple[np.ndarray, ...]:
    """Return each seed's text index, start, length, hash and flanks. Nearby repeats of a k-mer form one seed."""
    k = settings.k
    window = settings.window
    hashes = words.hashes()
    kmers, offsets = shingles(hashes, words.bounds, k)
    window_minima = _sliding_extreme(np.minimum, np.pad(kmers, (0, window - 1)), window)
    # A window that runs past the end of its text selects no minimizer.
    window_minima[np.maximum(offsets[1:, None] - np.arange(1, window), 0)] = 0
    positions = np.flatnonzero(
        kmers
        == _sliding_extreme(np.maximum, np.pad(window_minima, (window - 1, 0)), window)
    )
    positions = positions[kmers[positions] != 0]
    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
    )
    kmer_order = np.argsort(kmers[positions], kind="stable")
    text_idx = text_idx[kmer_order]
    positions = positions[kmer_order]
    runs = run_offsets(
        text_idx,
        kmers[positions],
        np.cumsum(np.diff(positions, prepend=0) > _MAX_PERIOD),
    )
    text_idx = text_idx[runs[:-1]]
    first_pos = positions[runs[:-1]]
    last_pos = positions[runs[1:] - 1]
    starts = first_pos - offsets[text_idx]
    return (
        text_idx,
        starts,
        last_pos - first_pos + k,
        kmers[first_pos],
        compute_flanks(hashes, words.bounds, text_idx, starts, k),
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``window`` values by repeatedly doubling the span."""
    span = 1
    while span < window:
        shift = min(span, window - span)
        values = reducer(values[:-shift], values[shift:])
        span = span + shift
    return values


class FenwickMax:
    """Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self.tree = [min_value] * (size + 1)

    def store(self, index: int, value: tuple) -> None:
        """Update the entry at ``index`` if ``value`` is greater."""
        index += 1
        while index < len(self.tree) and self.tree[index] < value:
            self.tree[index] = value
            index += index & -index

    def below(self, index: int) -> tuple:
        """Return the maximum value over indices 0 to ``index - 1``."""
        prefix_max = self.tree[0]
        while index:
            prefix_max = max(prefix_max, self.tree[index])
            index &= index - 1
        return prefix_max


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float
) -> list[list[Match]]:
    """Partition ``matches``, sorted by start, into chains that ascend in both texts, highest score first.

    A chain's score is its matched word count minus ``gap_cost`` per skipped word. The gap penalty separates
    into one term per match, so the best predecessor is a prefix maximum over source positions.
    """
    source_starts = sorted(match.source_start for match in matches)
    tree = FenwickMax(len(matches), (-np.inf, -1))
    scores, predecessors = [], []
    for index, match in enumerate(matches):
        rank = bisect_left(source_starts, match.source_start)
        prefix_score, best_predecessor = tree.below(rank)
        gain = prefix_score - gap_cost * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(best_predecessor if gain > 0 else None)
        tree.store(
            rank, (scores[-1] + gap_cost * (match.end + match.source_end), index)
        )

    chains, unassigned = [], set(range(len(matches)))
    for index in sorted(unassigned, key=lambda i: -scores[i]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def split_at_gaps(chain: Sequence[Match], max_gap: int) -> list[Sequence[Match]]:
    """Split a chain wherever the gap in either text exceeds ``max_gap`` words."""
    gaps = (
        max(right.start - left.end, right.source_start - left.source_end)
        for left, right in pairwise(chain)
    )
    split_indices = [index for index, gap in enumerate(gaps, 1) if gap > max_gap]
    return [
        chain[start:end]
        for start, end in pairwise([0, *split_indices, len(chain)])
        if start < end
    ]


def align(
    words: np.ndarray, source: np.ndarray, chain: Sequence[Match], max_gap: int
) -> list[Match]:
    """Extend the seeds in ``chain`` in both directions, across edits, into ascending, verified exact matches."""
    runs: list[Match] = []
    for seed in chain:
        prev_end, prev_source_end = (
            (runs[-1].end, runs[-1].source_end) if runs else (0, 0)
        )
        overlap = max(prev_end - seed.start, prev_source_end - seed.source_start, 0)
        if overlap >= seed.length:
            continue
        start, source_start = seed.start + overlap, seed.source_start + overlap
        left_runs = _extend(
            words[prev_end:start][::-1],
            source[prev_source_end:source_start][::-1],
            max_gap,
        )
        runs += [
            Match(start - run.end, source_start - run.source_end, run.length)
            for run in left_runs
        ][::-1]
        right_runs = _extend(words[start:], source[source_start:], max_gap)
        runs += [
            Match(start + run.start, source_start + run.source_start, run.length)
            for run in right_runs
        ]
    return runs


def _extend(words: np.ndarray, source: np.ndarray, max_gap: int) -> Iterator[Match]:
    """Yield exact matches from the start of both texts, resuming at the nearest match after each mismatch."""
    start = source_start = 0
    lookahead = max_gap + _RESUME_WORDS
    while True:
        length = _common_prefix_length(words[start:], source[source_start:])
        if length:
            yield Match(start, source_start, length)
        start = start + length
        source_start = source_start + length
        is_equal = (
            words[start : start + lookahead, None]
            == source[source_start : source_start + lookahead]
        )
        for _ in range(_RESUME_WORDS - 1):
            is_equal = is_equal[:-1, :-1] & is_equal[1:, 1:]
        skips, source_skips = np.nonzero(is_equal)
        if not len(skips):
            return
        nearest = np.argmin(
            np.maximum(skips, source_skips) * lookahead + abs(skips - source_skips)
        )
        start = start + int(skips[nearest])
        source_start = source_start + int(source_skips[nearest])


def _common_prefix_length(words: np.ndarray, source: np.ndarray) -> int:
    limit, length = min(len(words), len(source)), 0
    while length < limit:
        end = min(2 * length + 256, limit)
        mismatches = np.flatnonzero(words[length:end] != source[length:end])
        if len(mismatches):
            return length + int(mismatches[0])
        length = end
    return limit


def edit_distance(words: np.ndarray, source: np.ndarray) -> int:
    """Return the word-level Levenshtein distance between two texts."""
    row = positions = np.arange(len(source) + 1)
    for word in words:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (source != word))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row[-1])


def passages(
    words: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    settings: PassageSettings,
) -> Iterator[tuple[Sequence[Match], int]]:
    """Yield the exact matches and edit count of each passage along ``chain``.

    A segment with too many edits is split at the gap with the most edits, so qualifying parts are not lost.
    """
    segments = split_at_gaps(
        align(words, source, chain, settings.max_gap), settings.max_gap
    )
    while segments:
        runs = segments.pop()
        n_words = runs[-1].end - runs[0].start
        if n_words < settings.min_words:
            continue
        edits = [
            edit_distance(
                words[left.end : right.start],
                source[left.source_end : right.source_start],
            )
            for left, right in pairwise(runs)
        ]
        if (n_words - sum(edits)) / n_words >= settings.min_identity:
            yield runs, sum(edits)
        else:
            split_index = 1 + max(
                range(len(edits)), key=lambda i: (edits[i], -abs(2 * i - len(edits)))
            )
            segments += [runs[:split_index], runs[split_index:]]
