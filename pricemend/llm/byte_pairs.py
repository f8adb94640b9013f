"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from pricemend.llm.batches import from_binary, to_binary, to_lists
from pricemend.llm.words import concat_text_bytes

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern always splits before a space that is not followed by whitespace.
# These bytes can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
# Texts are split at the space inside this separator, so no word can contain it.
_WORD_BREAK = "\x01 \x02"


def end_token(ranks: dict[bytes, int]) -> int:
    """Return the end-of-text token id, which is the first id after the vocabulary."""
    return max(ranks.values()) + 1


def token_dtype(ranks: dict[bytes, int]) -> str:
    """Return the narrowest little-endian NumPy dtype that fits all token ids."""
    return "<u2" if end_token(ranks) < 1 << 16 else "<u4"


class BytePairEncoder:
    """BPE encoder that matches tiktoken's ordinary encoding. Input text is never parsed as special tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.end = end_token(ranks)
        self.dtype = np.dtype(token_dtype(ranks))
        self.encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_WORD_BREAK: self.end},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an end token after each text, and the per-text offsets."""
        data, text_offsets = concat_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
        # Treat the space after each text as its own word, so its single token can be replaced by the end token.
        is_boundary[text_offsets] = is_boundary[text_offsets[1:] - 1] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary(data, word_offsets).dictionary_encode()
        tokens, token_offsets = from_binary(
            self._encode_each(words.dictionary).take(words.indices), self.dtype
        )
        tokens = tokens.copy()
        token_offsets = token_offsets[np.searchsorted(word_offsets, text_offsets)]
        tokens[token_offsets[1:] - 1] = self.end
        return tokens, token_offsets

    def _encode_each(self, words: pa.Array) -> pa.Array:
        joined = pc.binary_join(
            to_lists(words.cast(pa.string()), np.array([0, len(words)])), _WORD_BREAK
        )
        tokens = self.encoding.encode_to_numpy(
            joined[0].as_py() + _WORD_BREAK, allowed_special="all"
        )
        separator_positions = np.flatnonzero(tokens == self.end)
        offsets = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        )
        return to_binary(tokens[tokens != self.end].astype(self.dtype), offsets)
