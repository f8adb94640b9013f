"""Test the hidden Markov model against brute-force path enumeration, and its scores against unigram counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from pricemend.llm import queries
from pricemend.llm.hidden_markov import HiddenMarkovModel
from pricemend.llm.language_model import ModelSettings, fit_language_model
from tests.helpers import values
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    random_text,
    read_table_rows,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def expected_unigram_row(text, counts):
    smoothed_total = counts.total() + len(counts) + 1
    freqs = [counts[token] for token in tokenize(text)]
    return (
        len(freqs),
        sum(map(bool, freqs)),
        pytest.approx(sum(math.log10((n + 1) / smoothed_total) for n in freqs)),
    )


@pytest.mark.parametrize("window", [1, 2, 3, 512])
def test_likelihoods_and_expected_counts_match_brute_force_for_any_window_size(window):
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[2, 0], [1, 1, 3, 0, 2], [3], [0, 2, 2, 1, 0]]
    log_likelihoods = []
    expected = np.zeros(model.counts_shape)
    for symbols in sequences:
        counts = np.zeros(model.counts_shape)
        for path in product(range(3), repeat=len(symbols)):
            transition_prob = math.prod(
                model.transitions[transition] for transition in pairwise(path)
            )
            joint_prob = (
                model.initial[path[0]]
                * transition_prob
                * model.emissions[symbols, path].prod()
            )
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (row_indices, path * 2), joint_prob)
        log_likelihoods.append(math.log10(counts[0].sum()))
        expected += counts / counts[0].sum()

    model_args = np.concatenate(sequences), np.array([0, 2, 7, 8, 13]), window
    np.testing.assert_allclose(
        model.log10_likelihoods(*model_args), log_likelihoods, rtol=1e-12
    )
    counts, total_log_likelihood = model.expected_counts(*model_args)
    np.testing.assert_allclose(counts, expected, rtol=1e-5)
    assert total_log_likelihood == pytest.approx(sum(log_likelihoods), rel=1e-5)


def test_query_counts_tokens_exactly_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert {
        row.doc_id: (row.n_tokens, row.n_known, row.base_score) for row in rows
    } == {doc_id: expected_unigram_row(text, counts) for doc_id, text in texts.items()}
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {counts.total()}
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.mean(gains) > 0.15 and np.mean(np.array(gains) > 0) > 0.85


def test_training_learns_word_order_and_improves_monotonically(spark):
    docs_df = make_documents(spark, ["a " * 30 + "b " * 30] * 20)
    model = fit_language_model(docs_df, ModelSettings(n_states=3, max_iterations=4))
    assert list(model.curve) == sorted(model.curve)
    grouped_score, alternating_score = values(
        model.score(make_documents(spark, ["a " * 20 + "b " * 20, "a b " * 20])),
        "score",
    )
    assert 0 > grouped_score > alternating_score + 5


def test_training_learns_alternating_words_and_stops_on_convergence(spark):
    model = fit_language_model(
        make_documents(spark, ["a b " * 400] * 5), ModelSettings(max_iterations=30)
    )
    alternating_score, grouped_score = values(
        model.score(make_documents(spark, ["a b " * 20, "a " * 20 + "b " * 20])),
        "score",
    )
    assert len(model.curve) < 30 and alternating_score > grouped_score + 5


@pytest.mark.parametrize("max_local_tokens", [0, 10**6])
def test_single_state_model_matches_unigram_with_local_or_distributed_counts(
    spark, max_local_tokens
):
    settings = ModelSettings(
        n_states=1,
        max_iterations=1,
        min_symbol_count=2,
        max_local_tokens=max_local_tokens,
    )
    model = fit_language_model(make_documents(spark, edge_case_rows()), settings)
    counts = Counter(
        token for _, text, _ in edge_case_rows() for token in tokenize(text)
    )
    rows = [*edge_case_rows(), (8, random_text(40, "unseen"), "web")]
    actual = values(
        model.score(make_documents(spark, rows)),
        "doc_id",
        "score",
        "n_tokens",
        "n_known",
        "base_score",
    )
    texts = {doc_id: text for doc_id, text, _ in rows}
    assert [row[2:] for row in actual] == [
        expected_unigram_row(texts[row[0]], counts) for row in actual
    ]
    assert len(actual) == len(rows) and all(
        score == pytest.approx(base_score, rel=0.2)
        for _, score, *_, base_score in actual
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = fit_language_model(
        make_documents(spark, []), ModelSettings(max_iterations=1)
    )
    (row,) = model.score(make_documents(spark, ["a b"])).collect()
    assert (model.n_tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0,
    ) and -10 < row.score < 0
    assert model.score(make_documents(spark, [])).isEmpty()
