"""Sketches of the words flanking a seed match, used to filter out chance matches.

Most texts that share a few words diverge immediately afterwards. A sketch detects this without fetching either
text. It stores four bits for each of the eight words before and eight words after the seed, nearest first.
"""

from __future__ import annotations

import math

import numpy as np

FLANK_WORDS = 8

_BITS = 4
_SYMBOL_MASK = (1 << _BITS) - 1
_LEFT_FLANK_MASK = (1 << _BITS * FLANK_WORDS) - 1
_NO_WORD = 0


def compute_flanks(
    hashes: np.ndarray,
    bounds: np.ndarray,
    text_idx: np.ndarray,
    starts: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute a flank sketch from word ``hashes`` for each ``k``-word seed. ``starts`` are relative to each text."""
    symbols = (hashes % np.uint64(_SYMBOL_MASK)).view(np.int64) + 1
    flanks = np.zeros(len(starts), np.int64)
    positions = bounds[text_idx] + starts
    n_remaining = bounds[text_idx + 1] - positions
    for slot, offset in enumerate(
        [*range(-1, -FLANK_WORDS - 1, -1), *range(k, k + FLANK_WORDS)]
    ):
        in_bounds = starts >= -offset if offset < 0 else offset < n_remaining
        flanks |= (
            np.where(in_bounds, symbols.take(positions + offset, mode="clip"), _NO_WORD)
            << _BITS * slot
        )
    return flanks


def outer_flanks(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Combine the left flank of a run's ``first`` seed with the right flank of its ``last`` seed."""
    return first & _LEFT_FLANK_MASK | last & ~_LEFT_FLANK_MASK


def flanks_match(
    flanks: np.ndarray, source_flanks: np.ndarray, min_identity: float
) -> np.ndarray:
    """Check whether the left or right flank's edit distance is at most one more than ``min_identity`` allows."""
    shifts = _BITS * np.arange(2 * FLANK_WORDS).reshape(2, FLANK_WORDS).T[:, :, None]
    symbols, source_symbols = (
        (sketch >> shifts & _SYMBOL_MASK).astype(np.int8)
        for sketch in (flanks, source_flanks)
    )
    positions = np.arange(FLANK_WORDS + 1, dtype=np.int8)[:, None, None]
    dp_row = positions + np.zeros_like(symbols[0])
    min_edits = FLANK_WORDS
    for symbol in symbols:
        is_mismatch = (source_symbols != symbol) | (symbol == _NO_WORD)
        dp_row = np.concatenate(
            [dp_row[:1] + 1, np.minimum(dp_row[1:] + 1, dp_row[:-1] + is_mismatch)]
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
        # An insertion or deletion makes one sketch end before the other, so trailing gaps are not penalised.
        min_edits = np.minimum(min_edits, dp_row[-1])
    return (
        np.minimum(min_edits, dp_row.min(axis=0)).min(axis=0)
        <= math.ceil(FLANK_WORDS * (1 - min_identity)) + 1
    )
