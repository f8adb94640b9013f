"""Test the WordPiece automaton against a reference greedy longest-match-first tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricemend.llm import queries
from pricemend.llm.token_counts import UNKNOWN, PieceAutomaton, count_tokens
from pricemend.llm.vocabularies import read_word_pieces, vocabulary_file
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    read_table_rows,
    split_words,
)


def greedy_token_count(word, pieces):
    text, start, count = b" " + word, 0, 0
    while start < len(text):
        match_ends = (
            end
            for end in range(min(start + 50, len(text)), start, -1)
            if text[start:end] in pieces
        )
        start, count = next(match_ends, None), count + 1
        if start is None:
            return UNKNOWN
    return count


def expected_row(doc_id, text, pieces):
    counts = [greedy_token_count(word.encode(), pieces) for word in split_words(text)]
    return (
        doc_id,
        len(counts),
        sum(1 if n == UNKNOWN else n for n in counts),
        counts.count(UNKNOWN),
    )


@pytest.fixture(scope="module")
def pieces():
    return read_word_pieces(vocabulary_file(queries.WORD_PIECE_VOCABULARY))


@settings(deadline=None, max_examples=300)
@given(
    st.sets(
        st.tuples(st.sampled_from(["", " "]), st.text("ab", max_size=4)).map("".join),
        min_size=6,
    ),
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=5),
)
def test_automaton_matches_greedy_token_count_for_any_vocabulary(vocabulary, words):
    vocabulary, words = {piece.encode() for piece in vocabulary}, [
        word.encode() for word in words
    ]
    automaton = PieceAutomaton.build(vocabulary)
    assert [automaton.count(word) for word in words] == [
        greedy_token_count(word, vocabulary) for word in words
    ]


def test_parses_wordpiece_continuation_markers(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    automaton = PieceAutomaton.build(read_word_pieces(tmp_path / "vocab.txt"))
    assert [automaton.count(word) for word in (b"abcdz", b"abcdx", b"abcd", b"b")] == [
        4,
        1,
        UNKNOWN,
        UNKNOWN,
    ]


def test_query_counts_tokens_in_every_document(spark, small_dir, pieces):
    expected = [
        expected_row(row["doc_id"], row["text"], pieces)
        for row in read_table_rows(small_dir, "documents")
    ]
    assert sorted(
        map(tuple, queries.word_piece_counts(spark, small_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_tokens_per_row_for_edge_case_and_empty_input(spark, pieces, rows):
    actual = count_tokens(make_documents(spark, rows), pieces).collect()
    assert list(map(tuple, actual)) == [
        expected_row(doc_id, text, pieces) for doc_id, text, _ in rows
    ]
