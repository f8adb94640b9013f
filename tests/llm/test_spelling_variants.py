"""Test spelling groups against a brute-force pairwise word comparison. All misspellings are synthetic."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql.functions import length

from pricemend.llm.spelling_variants import (
    SpellingSettings,
    group_spellings,
    generate_rotations,
    word_occurrences,
)
from pricemend.sources.workspace import create_local_df
from tests.helpers import values
from tests.llm.corpora import make_documents, edge_case_rows


def is_within_one_edit(left, right):
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    suffix_length = max(len(left), len(right)) - len(commonprefix([left, right])) - 1
    return left[len(left) - suffix_length :] == right[len(right) - suffix_length :]


def expected_groups(counts, find_neighbours):
    """Return the expected rows, sorted, given word counts and a function that lists a word's neighbours."""
    neighbours = {word: find_neighbours(word) for word in counts}
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if candidates and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word):
        return word if corrections[word] is None else find_root(corrections[word])

    return sorted(
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    )


def collect_spelling_groups(spark, counts, **settings):
    rows = [(word, 0, 0) for word in Counter(counts).elements()]
    occurrences_df = create_local_df(spark, rows, "word string, n int, rank int")
    return sorted(
        map(
            tuple,
            group_spellings(occurrences_df, SpellingSettings(**settings)).collect(),
        )
    )


def test_corrections_handle_ties_doubled_letters_and_chains(spark):
    counts = {
        "letter": 12,
        "better": 12,
        "leter": 6,
        "etter": 3,
        "later": 3,
        "lette": 7,
    }
    excluded_counts = {"lett": 99, "setter": 2, None: 5}
    assert collect_spelling_groups(spark, counts | excluded_counts) == [
        ("better", None, "better", 12, 2, None),
        ("etter", "better", "better", 3, 2, 12),
        ("later", "leter", "letter", 3, 1, 6),
        ("leter", "letter", "letter", 6, 2, 12),
        ("lette", None, "lette", 7, 1, None),
        ("letter", None, "letter", 12, 4, None),
    ]


def test_no_missing_or_duplicate_neighbours_in_dense_vocabulary_of_short_and_long_words(
    spark,
):
    rng = random.Random(0)
    padding = ["", "a" * 47, "é" * 70]
    words = [
        "".join(rng.choices("a$é😀", k=rng.randint(0, 5))).join(
            rng.choices(padding, k=2)
        )
        for _ in range(700)
    ]
    counts = {word: 2 ** rng.randrange(6) for word in words}
    expected = expected_groups(
        counts,
        lambda word: [other for other in counts if is_within_one_edit(word, other)],
    )
    assert collect_spelling_groups(spark, counts, min_length=0, min_count=1) == expected


def test_rotation_length_is_bounded_for_long_words():
    assert max(len(prefix) for prefix, _ in generate_rotations("ab" * 5000)) < 100


def test_tokenizes_latin_runs_and_lowercases_only_ascii(spark):
    occurrences_df = word_occurrences(
        make_documents(spark, ["ÉTÉ, don't 2×ß漢Z", None])
    )
    assert [row.word for row in occurrences_df.collect()] == [
        "ÉtÉ",
        "don",
        "t",
        "×ß",
        "z",
    ]


def test_groups_edge_case_rows_and_long_words(spark):
    docs_df = make_documents(
        spark,
        [*edge_case_rows(), (8, f"{'y' * 70_000} " * 5), *[(None, "Y" * 69_999)] * 3],
    )
    groups_df = group_spellings(word_occurrences(docs_df)).filter("length(word) > 99")
    assert values(groups_df, "n", "n_near", length("root")) == [
        (3, 1, 70_000),
        (6, 1, 70_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(word_occurrences(make_documents(spark, []))).isEmpty()


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="min_ratio"):
        SpellingSettings(min_ratio=1)
