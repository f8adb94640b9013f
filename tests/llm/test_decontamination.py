"""Test contamination search against brute-force edit distance. All items and their corruptions are synthetic."""

import random

import numpy as np
import pytest

from pricemend.llm import q_grams, queries
from pricemend.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from pricemend.llm.q_grams import MatchSettings, PassageIndex, case_folding_table
from pricemend.sources.workspace import create_local_df
from tests.helpers import assert_same_rows, values
from tests.llm.corpora import (
    COLUMNS,
    make_documents,
    edge_case_rows,
    random_text,
    read_table_rows,
)


def make_benchmark(spark, texts):
    items = [(n, text, "extra") for n, text in enumerate(texts)]
    return create_local_df(spark, items, "item_id long, text string, start string")


def min_substring_edit_distance(pattern, text):
    positions = np.arange(len(text) + 1)
    code_points = np.array([ord(c) for c in text])
    distances = np.zeros_like(positions)
    for char in pattern:
        distances = np.append(
            distances[0] + 1,
            np.minimum(distances[1:] + 1, distances[:-1] + (code_points != ord(char))),
        )
        distances = np.minimum.accumulate(distances - positions) + positions
    return distances.min()


def corrupt_text(text, n_edits, rng):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "c"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(("q", "error_rate"), [(8, 0.1), (4, 0.2), (8, 0.0)])
def test_search_finds_all_matches_with_minimum_edit_distance(
    monkeypatch, q, error_rate
):
    monkeypatch.setattr(q_grams, "_HITS_AT_ONCE", 50)
    rng = random.Random(q)

    def random_string(max_length):
        return "".join(
            rng.choices("abcé漢", k=rng.randint(max_length // 3, max_length))
        )

    items = [random_string(max_length) for max_length in (79, 79, 79, 79, 200, 200)]
    corrupted_items = [
        corrupt_text(rng.choice(items), rng.randint(0, 18), rng) for _ in range(150)
    ]
    texts = [
        random_string(rng.choice([0, 90])) + text + random_string(rng.choice([0, 90]))
        for text in corrupted_items
    ]
    passages = {
        (item_idx, passage_idx): text[: start + 64][-64:]
        for item_idx, text in enumerate(items)
        for passage_idx, start in enumerate(range(0, max(len(text) - 32, 1), 32))
    }
    expected = {
        (t, *key): edits
        for t, text in enumerate(texts)
        for key, passage in passages.items()
        if (edits := min_substring_edit_distance(passage, text))
        <= min(len(passage) * error_rate + 1e-9, len(passage) // q - 1)
    }

    (index,) = PassageIndex.build(
        items, case_folding_table(), MatchSettings(q=q, error_rate=error_rate)
    )
    matches = list(zip(*index.search(texts)))
    assert (
        expected
        and {
            (t, item_idx, passage_idx): edits
            for t, item_idx, passage_idx, _, edits, _, _ in matches
        }
        == expected
    )
    assert all(
        min_substring_edit_distance(passages[i, n], texts[t][start:end]) == edits
        for t, i, n, _, edits, start, end in matches
    )


def test_finds_fixed_length_excerpt_regardless_of_item_length():
    items = [random_text(99, size).replace(" ", "")[:size] for size in range(95, 260)]
    (index,) = PassageIndex.build(items, case_folding_table(), MatchSettings())
    text_indices, item_indices, *_ = index.search(
        [item[(len(item) - 95) // 2 :][:95] for item in items]
    )
    assert set(zip(text_indices, item_indices)) == {(n, n) for n in range(len(items))}


def test_short_items_require_exact_whole_word_match_and_set_is_short(spark):
    texts = [
        "What is the boiling pt?",
        "what is the boiling pts",
        "what is the boilinx pt",
        "So, 42!",
        "7",
        "142 x7",
    ]
    leaks_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, ["What is the boiling pt?", "42", " 7"]),
    )
    assert values(leaks_df, "doc_id", "item_id", "is_short", "start", "end") == [
        (1, 0, True, 0, 22),
        (4, 1, True, 4, 6),
        (5, 2, True, 0, 1),
    ]


def test_finds_reformatted_edited_and_partial_leaks_regardless_of_block_size(spark):
    short_item = random_text(14, "short")
    long_item = random_text(90, "long")
    reformatted = short_item.upper().replace(" ", ",\n ")
    texts = [
        f"😀 {reformatted}.",
        short_item.replace(short_item[30:33], "XX"),
        long_item[150:255],
        long_item[:50],
        random_text(300, "clean"),
    ]
    docs_df = make_documents(spark, texts)
    benchmark_df = make_benchmark(spark, [short_item, long_item, "a b c", "", None])
    leaks_df = find_contamination(docs_df, benchmark_df)
    assert set(values(leaks_df.filter("doc_id = 1"), "edits")) == {0}
    assert values(flag_contamination(docs_df, leaks_df), "leaks")[0] == [
        (0, 2, 2 + len(reformatted), 0, False)
    ]
    assert values(flag_contamination(docs_df, leaks_df), "leaks.item_id") == [
        [0],
        [0],
        [1],
        [],
        [],
    ]
    assert_same_rows(
        find_contamination(docs_df, benchmark_df, MatchSettings(block_chars=250)),
        leaks_df,
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    items = [row["text"] for row in read_table_rows(data_dir, "benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items)
        for row in read_table_rows(data_dir, "documents")
    }
    assert (
        dict(
            values(
                queries.benchmark_contamination(spark, data_dir),
                "doc_id",
                "contaminated",
            )
        )
        == expected
    )


def test_retains_edge_case_rows_unless_contaminated(spark):
    items = [
        random_text(30_000, "long")[-200:],
        random_text(20, "twice"),
        random_text(20, "twice"),
        "y" * 100,
        "!" * 99,
    ]
    clean_df = drop_contaminated(
        make_documents(spark, edge_case_rows()), make_benchmark(spark, items)
    )
    assert (clean_df.columns, values(clean_df, "doc_id")) == (
        COLUMNS,
        [None, -(2**63), 1, 2, 3, 4, 2**63 - 1],
    )


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [random_text(20, 1)])
    ).isEmpty()
    assert find_contamination(
        make_documents(spark, [random_text(20, 1)]), make_benchmark(spark, [])
    ).isEmpty()


def test_rejects_settings_that_violate_q_gram_lemma():
    with pytest.raises(ValueError, match="error rate"):
        MatchSettings(q=8, error_rate=0.2)
