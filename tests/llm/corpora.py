"""Small synthetic corpora for tests."""

import random
import re

import pyarrow.parquet as pq

from pricemend.llm.words import WORD
from pricemend.sources.workspace import create_local_df

# These names collide with columns that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "part",
    "key",
    "count",
    "size",
    "score",
    "spans",
    "start",
    "block",
    "time",
    "a.b",
)
COLUMNS = ["doc_id", "text", "source", *CONFLICTING_COLUMNS]

_SCHEMA = ", ".join(["doc_id long", *(f"`{name}` string" for name in COLUMNS[1:])])


def random_text(n_words, seed):
    """Generate ``n_words`` random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def split_words(text):
    """Split text into words using the ``WORD`` regex."""
    return re.findall(WORD, text or "")


def replace_words(text, positions):
    """Replace the word at each of ``positions`` with a new one."""
    return " ".join(
        f"new{n}" if n in positions else word
        for n, word in enumerate(split_words(text))
    )


def make_documents(spark, rows):
    """Build a DataFrame from texts (with IDs starting at 1), or (doc_id, text) or (doc_id, text, source) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows, 1)
    ]
    return create_local_df(
        spark, [(*row, "web")[:3] + CONFLICTING_COLUMNS for row in rows], _SCHEMA
    )


def edge_case_rows():
    """Return rows covering null, empty, blank, tiny, very long and whitespace-free texts, duplicates and null IDs."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "web"),
        (4, "x", "books"),
        (5, random_text(30_000, "long"), "books"),
        (6, "y" * 70_000, "web"),
        (7, random_text(80, "twice"), None),
        (7, random_text(80, "twice"), None),
        (None, random_text(80, "nameless"), "web"),
        (-(2**63), "İ ß Σ 漢字　😀 \x00\x01 \x02 <|endoftext|> ", "web"),
        (2**63 - 1, "spam " * 500, "web"),
    ]


def read_table_rows(data_dir, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
