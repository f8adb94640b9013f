"""Language-independent document statistics that distinguish prose from markup, all-caps text and spam."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from pricemend.llm.batches import run_offsets, split_by_text_size
from pricemend.llm.words import Words, shingles, segment_sums

_PROSE_MARKS = ".,;:'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_MARKS.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_MARKS
    ),
    "line_breaks": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20

STATISTICS = (
    "log_words",
    "log_word_length",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "commonest_triple",
)


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Null and empty texts produce all zeros.

    Apart from the two log features, all values are square roots of ratios, which spreads out small values.
    """
    chunks = [
        _compute_chunk_statistics(Words.of(texts[start:end]))
        for start, end in split_by_text_size(texts)
    ]
    return np.concatenate([np.zeros((0, len(STATISTICS))), *chunks], dtype=np.float32)


def _compute_chunk_statistics(words: Words) -> np.ndarray:
    n_words = np.maximum(words.counts(), 1)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    ratios = [
        *_byte_class_ratios(words),
        segment_sums(lengths <= _SHORT_WORD_BYTES, words.bounds) / n_words,
        segment_sums(lengths >= _LONG_WORD_BYTES, words.bounds) / n_words,
        *_repetition_ratios(hashes, words.bounds),
        *_repetition_ratios(*shingles(hashes, words.bounds, 3)),
    ]
    sizes = [words.counts(), segment_sums(lengths, words.bounds) / n_words]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def _byte_class_ratios(words: Words) -> list[np.ndarray]:
    n_bytes = np.diff(words.byte_bounds)
    bin_idx = np.repeat(256 * np.arange(len(n_bytes)), n_bytes) + words.data
    histogram = np.bincount(bin_idx, minlength=256 * len(n_bytes)).reshape(-1, 256)
    return [
        histogram[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in _BYTE_CLASSES.values()
    ]


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of elements that duplicate any earlier element and the most frequent one."""
    counts = np.diff(offsets)
    row_bits = np.uint64(len(counts).bit_length())
    row_idx = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    runs = run_offsets(
        np.sort((row_idx << (np.uint64(64) - row_bits)) | (hashes >> row_bits))
    )
    repeat_counts = np.diff(runs) - 1
    first_runs = np.searchsorted(runs, offsets)
    max_repeats = np.maximum.reduceat(np.append(repeat_counts, 0), first_runs[:-1]) * (
        counts > 0
    )
    return segment_sums(repeat_counts, first_runs) / np.maximum(
        counts, 1
    ), max_repeats / np.maximum(counts, 1)
