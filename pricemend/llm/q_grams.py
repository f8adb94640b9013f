"""Approximate string matching for decontamination tasks: a q-gram filter followed by banded alignment."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from pricemend.llm.batches import (
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    run_offsets,
)
from pricemend.llm.words import GOLDEN_RATIO, uint64_windows

_BLANK = 0x20
# Sentinel that separates texts and never matches a character.
_BARRIER = 0
# Number of diagonals between the starts of consecutive, overlapping bands.
_BAND_STEP = 8
# One character with a space on each side.
_SHORTEST_PASSAGE = 3
_HITS_AT_ONCE = 1 << 16
_BANDS_AT_ONCE = 1 << 12
_ROWS_BETWEEN_PRUNING = 4
# Packs (passage, band) or (edit count, start) into one integer.
_BAND_KEY_STRIDE = 1 << 32


@dataclass(frozen=True)
class MatchSettings:
    """Contamination match criteria, applied after case folding and collapsing non-alphanumeric runs to a space.

    Each item is split into passages of ``passage_chars`` with 50% overlap; a shorter item is a single
    passage. A quotation of 1.5 times that length is therefore found in an item of any length. A passage
    may differ by ``error_rate`` edits per character, reduced only if it is too short to keep one q-gram
    intact otherwise. Items under ``short_chars`` must match exactly and on word boundaries. Each pass over
    the documents searches about ``block_chars`` characters of the benchmark.
    """

    q: int = 8
    error_rate: float = 0.1
    passage_chars: int = 64
    short_chars: int = 24
    block_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 1 <= self.q <= min(8, self.short_chars, self.passage_chars):
            raise ValueError(
                "q must lie between 1 and 8, and fit into the shortest passage"
            )
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError("the q-gram lemma needs an error rate below 1 / q")


@cache
def case_folding_table() -> np.ndarray:
    """Map alphanumeric code points to lowercase and all others, including those past the table's end, to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    table = np.array(
        [ord(char.lower()[0]) if char.isalnum() else _BLANK for char in characters],
        np.uint32,
    )
    return table[: np.flatnonzero(table != _BLANK)[-1] + 2]


def fold(
    texts: Sequence[str], table: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Case-fold and concatenate ``texts``, space-padded and separated by ``gap`` sentinels; collapse repeated spaces.

    Returns the code points, their positions before spaces were collapsed, and each text's start offset.
    """
    joined = (" " * (gap + 2)).join(["", *texts, ""])
    codes = table.take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
    )
    sentinel_offsets = 1 + lengths_to_offsets(
        np.array([len(text) + gap + 2 for text in texts], np.int64)
    )
    codes[concat_ranges(sentinel_offsets, np.full(len(sentinel_offsets), gap))] = (
        _BARRIER
    )
    keep_mask = codes != _BLANK
    keep_mask[1:] |= keep_mask[:-1].copy()
    source_positions = np.flatnonzero(keep_mask)
    return codes[source_positions], source_positions, sentinel_offsets[:-1] + gap + 1


@dataclass(frozen=True)
class PassageIndex:
    """The passages of a block of benchmark items, and a hash table of their q-grams.

    Passage ``p`` is number ``numbers[p]`` of item ``items[p]``, padded with a space at both ends if ``is_short[p]``.
    A slot's q-grams are stored in ``entries`` from offset ``firsts[slot]``. Each entry is the passage index
    shifted into the high 32 bits, minus the q-gram's offset in that passage.
    """

    q: int
    table: np.ndarray
    items: np.ndarray
    numbers: np.ndarray
    is_short: np.ndarray
    passages: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    firsts: np.ndarray
    is_used: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, texts: Sequence[str], table: np.ndarray, settings: MatchSettings
    ) -> list[PassageIndex]:
        """Index the benchmark ``texts``. Passages shorter than a q-gram go into a separate index."""
        codes = fold(texts, table, 1)[0]
        sentinel_offsets = np.flatnonzero(codes == _BARRIER)
        sizes = np.maximum(np.diff(sentinel_offsets) - 3, 0)
        max_offsets = np.maximum(sizes - settings.passage_chars, 0)
        stride = -(-settings.passage_chars // 2)
        counts = (sizes > 0) - (-max_offsets // stride)
        items = np.repeat(np.arange(len(texts)), counts)
        numbers = concat_ranges(0, counts)
        is_short = sizes[items] < min(settings.short_chars, settings.passage_chars)
        starts = (
            sentinel_offsets[items]
            + 2
            + np.minimum(numbers * stride, max_offsets[items])
            - is_short
        )
        lengths = (sizes - max_offsets)[items] + 2 * is_short
        max_edits = np.minimum(
            (lengths * settings.error_rate + 1e-9).astype(np.int64),
            lengths // settings.q - 1,
        )
        metadata = np.stack(
            [items, numbers, is_short, starts, lengths, max_edits * ~is_short]
        )
        is_below_q = lengths < settings.q
        fallback = (
            [cls._of(_SHORTEST_PASSAGE, table, codes, metadata[:, is_below_q])]
            if is_below_q.any()
            else []
        )
        return [cls._of(settings.q, table, codes, metadata[:, ~is_below_q]), *fallback]

    @classmethod
    def _of(
        cls, q: int, table: np.ndarray, codes: np.ndarray, metadata: np.ndarray
    ) -> PassageIndex:
        items, numbers, is_short, starts, lengths, budgets = metadata
        passages = codes.take(
            starts[:, None] + np.arange(lengths.max(initial=0)), mode="clip"
        )

        n_grams = lengths - q + 1
        n_slots = 1 << min(int(n_grams.sum()).bit_length() + 4, 22)
        slots = _qgram_hash_slots(codes, q, n_slots)[concat_ranges(starts, n_grams)]
        entries = np.repeat(
            np.arange(len(lengths)) * _BAND_KEY_STRIDE, n_grams
        ) - concat_ranges(0, n_grams)
        counts = np.bincount(slots, minlength=n_slots)
        offsets = lengths_to_offsets(counts).astype(np.int32)
        sorted_entries = entries[np.argsort(slots)]
        return cls(
            q,
            table,
            items,
            numbers,
            is_short,
            passages,
            lengths,
            budgets,
            offsets,
            counts > 0,
            sorted_entries,
        )

    @property
    def width(self) -> int:
        """Band width in diagonals, enough to contain any match whose hits fall in the band's central diagonals."""
        return _BAND_STEP + 2 * int(self.budgets.max(initial=0))

    def search(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return each passage's best match per text as (text, item, passage number, is_short, edits, start, end)."""
        codes, source_positions, text_starts = fold(texts, self.table, self.width)
        bands = self.candidate_bands(codes)
        batches = np.array_split(bands, len(bands) // _BANDS_AT_ONCE + 1)
        passage, edits, start, end = np.hstack(
            [self._align(codes, batch) for batch in batches]
        )
        start = start + self.is_short[passage]
        end = end - self.is_short[passage]

        # Crossing the sentinels exceeds any edit budget, but a match may extend past its text into them.
        text_index = (
            np.searchsorted(text_starts, source_positions[(start + end) // 2], "right")
            - 1
        )
        start = np.maximum(source_positions[start] - text_starts[text_index], 0)
        text_lengths = np.array([len(text) for text in texts], np.int64)
        end = np.minimum(
            source_positions[end - 1] + 1 - text_starts[text_index],
            text_lengths[text_index],
        )
        order = np.lexsort((end, start, edits, passage, text_index))
        best = order[run_offsets(text_index[order], passage[order])[:-1]]
        metadata = (
            values[passage[best]]
            for values in (self.items, self.numbers, self.is_short > 0)
        )
        return text_index[best], *metadata, edits[best], start[best], end[best]

    def candidate_bands(self, codes: np.ndarray) -> np.ndarray:
        """Return the bands that meet the q-gram lemma's threshold, packed as (passage, first diagonal)."""
        slots = _qgram_hash_slots(codes, self.q, len(self.is_used))
        positions = np.flatnonzero(self.is_used[slots])
        slots = slots[positions]
        offsets = self.firsts[slots]
        n_hits = self.firsts[slots + 1] - offsets
        min_hits = self.lengths + 1 - self.q * (self.budgets + 1)
        overlap = self.passages.shape[1] + self.width
        max_edits = (self.width - _BAND_STEP) // 2

        bands = [np.zeros(0, np.int64)]
        for start, end in split_by_weight(n_hits, _HITS_AT_ONCE):
            # Spans overlap by the length of a match, so at least one span contains all of a match's hits.
            span = slice(
                start, np.searchsorted(positions, positions[end - 1] + overlap)
            )
            hits = self.entries[concat_ranges(offsets[span], n_hits[span])] + np.repeat(
                positions[span], n_hits[span]
            )
            # With hits sorted by diagonal, a run is dense enough if its first and last hits are close.
            hits = np.append(
                np.sort(hits),
                len(min_hits) * _BAND_KEY_STRIDE
                + self.width * np.arange(min_hits.max()),
            )
            candidates = np.flatnonzero(
                hits[min_hits.min() - 1 : -1] - hits[: -min_hits.min()] <= max_edits
            )
            candidates = candidates[candidates < len(hits) - min_hits.max()]
            passage = (hits[candidates] + _BAND_KEY_STRIDE // 2) // _BAND_KEY_STRIDE
            is_dense = (
                hits[candidates + min_hits[passage] - 1] - hits[candidates]
                <= self.budgets[passage]
            )
            bands.append(
                np.unique((hits[candidates[is_dense]] & -_BAND_STEP) - max_edits)
            )
        return np.unique(np.concatenate(bands))

    def _align(self, codes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return (passage, edits, start, end) for the bands where the passage aligns within its edit budget.

        All bands advance together, one passage character at a time, and are pruned once over budget. Each cell
        packs the edit count and start offset of the best alignment ending on its diagonal.
        """
        passage = (bands + _BAND_KEY_STRIDE // 2) // _BAND_KEY_STRIDE
        starts = bands - passage * _BAND_KEY_STRIDE
        lengths = self.lengths[passage]
        budgets = self.budgets[passage]
        diagonals = np.arange(self.width)
        active = np.arange(len(bands))
        cells = np.tile(diagonals, (len(bands), 1))
        final_cells = cells + (budgets[:, None] + 1) * _BAND_KEY_STRIDE
        for row in range(lengths.max(initial=0)):
            window = codes.take(starts[active, None] + (row + diagonals), mode="clip")
            costs = cells + _BAND_KEY_STRIDE * (
                window != self.passages[passage[active], row, None]
            )
            np.minimum(
                costs[:, :-1], cells[:, 1:] + _BAND_KEY_STRIDE, out=costs[:, :-1]
            )
            cells = (
                np.minimum.accumulate(costs - diagonals * _BAND_KEY_STRIDE, axis=1)
                + diagonals * _BAND_KEY_STRIDE
            )
            is_last_row = lengths[active] == row + 1
            final_cells[active[is_last_row]] = cells[is_last_row]
            if row % _ROWS_BETWEEN_PRUNING == 0:
                keep_mask = (
                    cells.min(axis=1) // _BAND_KEY_STRIDE <= budgets[active]
                ) & (lengths[active] > row + 1)
                active = active[keep_mask]
                cells = cells[keep_mask]

        edits, match_offsets = np.divmod(final_cells.min(axis=1), _BAND_KEY_STRIDE)
        matches = np.stack(
            [
                passage,
                edits,
                starts + match_offsets,
                starts + final_cells.argmin(axis=1) + lengths,
            ]
        )
        return matches[:, edits <= budgets]


def _qgram_hash_slots(codes: np.ndarray, q: int, n_slots: int) -> np.ndarray:
    """Hash the q-gram at each position to a slot. Collisions only add false-positive hits."""
    hashes = uint64_windows(codes.astype(np.uint8)) * (
        GOLDEN_RATIO << np.uint64(64 - 8 * q)
    )
    hashes >>= np.uint64(65 - n_slots.bit_length())
    return hashes.view(np.int64)
