"""Read the vocabulary files of public tokenizers. The files are only needed on the driver."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(folder) / name


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary in tiktoken format as a token-to-id mapping."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def read_word_pieces(path: Path | str) -> set[bytes]:
    """Read a vocabulary's subword pieces as UTF-8 bytes. Word-initial pieces have a leading space.

    Accepts a SentencePiece ``.model``, a ``.tiktoken`` rank file, or a WordPiece list with one piece
    per line and a ``##`` prefix on continuation pieces.
    """
    path = Path(path)
    if path.suffix == ".tiktoken":
        return set(read_ranks(path))
    if path.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        return {
            model.id_to_piece(piece_id).replace("\u2581", " ").encode()
            for piece_id in range(model.vocab_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
    return {
        piece[2:] if piece.startswith(b"##") else b" " + piece
        for piece in path.read_bytes().split()
    }
