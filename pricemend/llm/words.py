"""Vectorized word splitting and hashing for batches of texts, without allocating per-word strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricemend.llm.batches import lengths_to_offsets, from_binary, concat_ranges

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position of ``data`` as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts``, with a space after each text, and the text offsets."""
    non_null_texts = texts.cast(pa.string()).fill_null("")
    return from_binary(pc.binary_join_element_wise(non_null_texts, "", " "), np.uint8)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split ``texts`` on ASCII whitespace."""
        data, byte_bounds = concat_text_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = uint64_windows(self.data)
        lengths = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        hashes = mix64(first_blocks + lengths.view(np.uint64) * GOLDEN_RATIO)

        long_word_indices = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_indices] - 1) // 8
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        word_indices = np.repeat(long_word_indices, n_extra_blocks)
        extra_blocks = (
            blocks[self.starts[word_indices] + block_offsets]
            & _LOW_BYTES[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        block_hashes = mix64(
            extra_blocks
            + hashes[word_indices]
            + block_offsets.view(np.uint64) * GOLDEN_RATIO
        )
        hashes[long_word_indices] = np.add.reduceat(
            block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes


def shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``size``-word shingles, in order, and their per-text offsets.

    A text with fewer than ``size`` words, even an empty one, produces a single shingle of all its words.
    """
    n_words = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, size))
    padded = np.zeros(padded_offsets[-1] + size - 1, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(size):
        window_hashes *= GOLDEN_RATIO
        window_hashes += padded[shift : shift + len(window_hashes)]
    n_shingles = np.diff(padded_offsets) - size + 1
    return mix64(
        window_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals
