"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from pricemend.llm import jaccard_join, queries
from pricemend.llm.jaccard_join import (
    count_links,
    deduplicate_by_similarity,
    find_similarity_classes,
)
from pricemend.llm.minhash import JoinSettings, NgramSets
from tests.helpers import values
from tests.llm.corpora import (
    COLUMNS,
    make_documents,
    edge_case_rows,
    random_text,
    replace_words,
    read_table_rows,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "class_id", "n_links", "nearest_id", "similarity")


def brute_force_jaccard_join(texts):
    """Compute the expected rows by comparing all pairs in a mapping of document ID to text."""
    ngram_sets = {}
    for doc_id, text in texts.items():
        words = split_words(text.lower())
        ngram_sets[doc_id] = {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        }
    links = {doc_id: {} for doc_id in texts}
    for left_id, left in ngram_sets.items():
        for right_id, right in ngram_sets.items():
            if (
                left_id < right_id
                and (overlap := len(left & right))
                / (union := len(left) + len(right) - overlap)
                >= 0.8
            ):
                links[left_id][right_id] = links[right_id][left_id] = overlap / union

    rows = []
    for doc_id in sorted(texts):
        component = {doc_id}
        while (
            frontier := {neighbor for member in component for neighbor in links[member]}
            - component
        ):
            component |= frontier
        near_duplicates = [
            (neighbor, similarity)
            for neighbor, similarity in sorted(links[doc_id].items())
            if similarity < 1
        ]
        nearest = max(near_duplicates, key=lambda link: link[1], default=(None, None))
        rows.append((doc_id, min(component), len(links[doc_id]), *nearest))
    return rows


@pytest.fixture
def n_compared(monkeypatch):
    """Record the total number of texts across all tiles for each ``_verify`` call."""
    original_verify, counts = jaccard_join._verify, []

    def counting_verify(tiles, settings):
        counts.append(tiles.count())
        return original_verify(tiles, settings)

    monkeypatch.setattr(jaccard_join, "_verify", counting_verify)
    return counts


@pytest.mark.parametrize(
    ("threshold", "recall", "banding"),
    [(0.8, 0.999, (23, 6)), (0.5, 0.9, (36, 4)), (1, 0.99, (1, 144))],
)
def test_banding_maximizes_rows_per_band_for_target_recall(threshold, recall, banding):
    assert JoinSettings(threshold=threshold, recall=recall).banding() == banding


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(threshold=0.1, max_hashes=8).banding()


def test_query_matches_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    expected = brute_force_jaccard_join(texts)
    assert values(
        queries.near_duplicate_classes(spark, data_dir), *RESULT_COLUMNS[:3]
    ) == [row[:3] for row in expected]
    assert (
        values(
            find_similarity_classes(queries.read_table(spark, data_dir, "documents")),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_tiling_skewed_group_neither_drops_nor_duplicates_links(spark):
    rng = random.Random(0)
    base_text = random_text(150, "hot")
    chain_text = random_text(200, "drifting")
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(0, 4)))
        for _ in range(150)
    ]
    texts += [replace_words(chain_text, range(0, 20 * step, 7)) for step in range(10)]
    texts += [
        random_text(12, "edge"),
        random_text(14, "edge").upper(),
        random_text(19, "edge"),
    ]
    rng.shuffle(texts)
    result_df = find_similarity_classes(
        make_documents(spark, texts), JoinSettings(block_texts=16)
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_jaccard_join(
        dict(enumerate(texts, 1))
    )


@examples(deadline=None)
@given(st.lists(st.tuples(st.text("abcdefgh"), st.booleans()), min_size=1))
def test_min_closeness_to_any_core_is_lower_bound_on_pairwise_similarity(samples):
    ngram_sets = NgramSets.of(
        pa.array([" ".join(letters) for letters, _ in samples]), 1
    )
    indices = np.arange(len(samples))
    closeness = ngram_sets.closeness(
        np.array([defines_core for _, defines_core in samples])
    )
    assert (
        ngram_sets.similarities(indices, indices)
        >= np.minimum.outer(closeness, closeness)
    ).all()


def test_link_counts_within_and_outside_cliques_match_brute_force(spark):
    rng = random.Random(3)
    base_text = random_text(200, "one")
    variant_text = f"{random_text(170, 'one')} {random_text(30, 'other')}"
    edits = [rng.sample(range(200), rng.choice([1, 1, 2, 2, 3, 5])) for _ in range(200)]
    texts = [
        replace_words(rng.choice([base_text, base_text, variant_text]), positions)
        for positions in edits
    ]
    texts += [
        *texts[:9],
        *(f"{base_text} page{n}" for n in range(20)),
        f"{random_text(185, 'one')} {random_text(15, 'other')}",
    ]
    rng.shuffle(texts)
    result_df = count_links(
        make_documents(spark, texts),
        JoinSettings(block_texts=16, recall=0.999999, max_hashes=200),
    )
    assert values(result_df, *RESULT_COLUMNS[:3]) == [
        row[:3] for row in brute_force_jaccard_join(dict(enumerate(texts, 1)))
    ]


def test_counts_clique_links_without_pairwise_comparison(spark, n_compared):
    rng = random.Random(4)
    template = random_text(300, "template")
    result_df = count_links(
        make_documents(
            spark,
            [replace_words(template, rng.sample(range(300), 2)) for _ in range(4000)],
        )
    )
    assert values(result_df, "class_id", "n_links") == [
        (1, 3999)
    ] * 4000 and n_compared == [0]


def test_template_variants_retain_links_to_each_other_and_to_other_documents(spark):
    rng = random.Random(0)
    page_words = split_words(random_text(150, "page"))
    notice = random_text(104, "notice")
    positions = [rng.choice([0, 40, 43, 149]) for _ in range(80)]
    texts = [
        " ".join([*page_words[:pos], f"own{n}", *page_words[pos + 1 :]])
        for n, pos in enumerate(positions)
    ]
    texts += [
        *texts[:5],
        f"{texts[5]} {random_text(30, 'shares what is otherwise private')}",
    ]
    # These variants are too dissimilar to link directly; the unmodified notice connects those with a 20-word suffix.
    texts += [
        notice,
        *(f"{notice} {random_text(rng.choice([20, 30]), n)}" for n in range(100)),
    ]
    rng.shuffle(texts)
    result_df = find_similarity_classes(
        make_documents(spark, texts), JoinSettings(block_texts=16)
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_jaccard_join(
        dict(enumerate(texts, 1))
    )


def test_compares_only_a_few_representatives_of_templated_pages(spark, n_compared):
    template = random_text(100, "template")
    result_df = find_similarity_classes(
        make_documents(
            spark, [f"{template} page{n}{' end' * (n % 2)}" for n in range(5000)]
        )
    )
    assert (
        values(result_df, "class_id", "n_links") == [(1, 4999)] * 5000
        and n_compared[0] < 50
    )


def test_deduplicating_sparsely_linked_group_matches_brute_force(spark, n_compared):
    rng = random.Random(1)
    base_text = random_text(150, "loose")
    texts = [replace_words(base_text, rng.sample(range(150), 3)) for _ in range(200)]
    deduped_df = deduplicate_by_similarity(
        make_documents(spark, texts),
        JoinSettings(block_texts=8, recall=0.999999, max_hashes=200),
    )
    expected_ids = sorted(
        {
            class_id
            for _, class_id, *_ in brute_force_jaccard_join(dict(enumerate(texts, 1)))
        }
    )
    assert (
        values(deduped_df, "doc_id") == expected_ids
        and 1 < len(expected_ids) < 150
        and len(n_compared) == 2
    )


def test_deduplicating_skewed_group_limits_replication_across_tiles(spark, n_compared):
    rng = random.Random(2)
    base_text = random_text(300, "crowd")
    settings = JoinSettings(block_texts=16)
    texts = [replace_words(base_text, rng.sample(range(300), 3)) for _ in range(600)]
    assert values(
        deduplicate_by_similarity(make_documents(spark, texts), settings), "doc_id"
    ) == [1]
    assert sum(n_compared) < 3 * len(texts)


def test_assigns_class_to_every_edge_case_row(spark):
    rows = [
        *edge_case_rows(),
        (8, replace_words(random_text(30_000, "long"), [29_999])),
        (9, replace_words(random_text(80, "twice"), [0])),
    ]
    actual = values(
        find_similarity_classes(
            make_documents(spark, rows), JoinSettings(block_ngrams=20_000)
        ),
        *RESULT_COLUMNS[:3],
    )
    assert len(actual) == len(rows)
    assert {
        (None, None, 0),
        (3, 1, 2),
        (4, 4, 0),
        (7, 7, 2),
        (8, 5, 1),
        (9, 7, 2),
    } < set(actual)


def test_keeps_one_row_per_class_even_with_duplicate_rows(spark):
    deduped_df = deduplicate_by_similarity(make_documents(spark, edge_case_rows()))
    assert (deduped_df.columns, values(deduped_df, "doc_id")) == (
        COLUMNS,
        [None, -(2**63), 1, 4, 5, 6, 7, 2**63 - 1],
    )


def test_rejects_conflicting_texts_with_same_id(spark):
    with pytest.raises(ValueError, match="1 clash, the first being doc_id 7"):
        count_links(
            make_documents(
                spark,
                [(None, "a"), (None, "b"), (3, "c"), (3, "c"), (7, "d"), (7, None)],
            )
        )


def test_empty_input_preserves_columns(spark):
    deduped_df = deduplicate_by_similarity(make_documents(spark, []))
    assert (deduped_df.count(), deduped_df.columns) == (0, COLUMNS)
