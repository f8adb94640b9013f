"""Test passage deduplication against quadratic chaining, brute-force 50-word windows and injected duplicates."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricemend.llm import queries, repeated_passages, spans
from pricemend.llm.chaining import (
    Match,
    PassageSettings,
    find_collinear_chains,
    edit_distance,
    find_seeds,
)
from pricemend.llm.repeated_passages import find_repeats, remove_repeats
from pricemend.llm.seed_join import find_recurring_seeds
from pricemend.llm.words import Words, shingles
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


def repeated_words(texts):
    """Return (doc_id, position) for each word in a 50-word window that also occurs in an earlier document."""
    seen, positions = set(), set()
    for doc_id, words in sorted(texts.items()):
        windows = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        positions |= {
            (doc_id, start + n)
            for start, window in enumerate(windows)
            if window in seen
            for n in range(50)
        }
        seen.update(windows)
    return positions


def apply_random_edits(words, n_edits, edit_types, rng):
    """Return a copy of ``words`` with ``n_edits`` random replacements, deletions or insertions."""
    segments = [[word] for word in words]
    for pos in rng.sample(range(len(words)), n_edits):
        new_word = f"new{rng.getrandbits(32)}"
        segments[pos] = {
            "replace": [new_word],
            "delete": [],
            "insert": [words[pos], new_word],
        }[rng.choice(edit_types)]
    return sum(segments, [])


def reference_edit_distance(words, source):
    row = list(range(len(source) + 1))
    for word in words:
        prev_row, row = row, [row[0] + 1]
        for pos, source_word in enumerate(source):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[pos + 1] + 1,
                    prev_row[pos] + (word != source_word),
                )
            )
    return row[-1]


def assert_passages_match_source(repeats, texts):
    for repeat in repeats:
        passage = texts[repeat.doc_id][repeat.start : repeat.end]
        source = texts[repeat.source_id][repeat.source_start : repeat.source_end]
        assert (
            edit_distance(np.array(passage), np.array(source))
            <= repeat.edits
            <= 0.2 * len(passage)
            and len(passage) >= 50
        )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(0, 300),
        st.tuples(st.integers(0, 300), st.integers(1, 20)),
        min_size=1,
    )
)
def test_first_chain_has_optimal_score(matches_by_start):
    matches = [Match(start, *rest) for start, rest in sorted(matches_by_start.items())]

    def gap_cost(before, after):
        return 0.1 * (after.start - before.end + after.source_start - before.source_end)

    best_scores = {}
    for match in matches:
        gains = [
            score - gap_cost(prev, match)
            for prev, score in best_scores.items()
            if prev.source_start < match.source_start
        ]
        best_scores[match] = match.length + max([0, *gains])
    chains = find_collinear_chains(matches, 0.1)
    score = sum(match.length for match in chains[0]) - sum(
        map(gap_cost, chains[0], chains[0][1:])
    )
    assert (
        score == pytest.approx(max(best_scores.values()))
        and sorted(sum(chains, [])) == matches
    )


def test_seeds_are_window_minimizers():
    words = Words.of(
        pa.array(
            [
                random_text(90, 1),
                None,
                random_text(9, 2),
                random_text(10, 3),
                random_text(60, 4),
            ]
        )
    )
    kmers, bounds = shingles(words.hashes(), words.bounds, 6)
    expected = {
        (doc_index, start + int(doc_kmers[start : start + 5].argmin()))
        for doc_index, doc_kmers in enumerate(np.split(kmers, bounds[1:-1]))
        for start in range(len(doc_kmers) - 4)
    }
    assert set(zip(*find_seeds(words, PassageSettings())[:2])) == expected


@pytest.mark.parametrize(
    ("min_words", "min_identity", "k"),
    [(50, 0.7, 5), (50, 0.8, 6), (50, 1, 20), (200, 0.8, 10)],
)
def test_seed_length_decreases_with_edit_tolerance(min_words, min_identity, k):
    config = PassageSettings(min_words, min_identity)
    assert config.k == k and config.k + config.window - 1 <= min_words


def test_drops_only_singleton_seeds_within_and_across_partitions(spark):
    texts = [
        f"{random_text(20, n)} {random_text(15, f'pair {n // 2}')} {random_text(12 * (n % 3), 'hot')}"
        for n in range(60)
    ]
    doc_indices, starts, _, kmers, _ = find_seeds(
        Words.of(pa.array(texts)), PassageSettings()
    )
    counts = Counter(kmers)
    expected = sorted(
        (doc_index + 1, start)
        for doc_index, start, kmer in zip(doc_indices, starts, kmers)
        if counts[kmer] > 1
    )
    seeds_df = find_recurring_seeds(
        make_documents(spark, texts).select("doc_id", "text").repartition(3),
        10**9,
        PassageSettings(),
    )
    assert sorted(values(seeds_df, "doc_id", "start")) == expected and 0 < len(
        expected
    ) < len(kmers)


def test_recall_reaches_90_percent_at_min_identity_even_after_fragments(spark):
    rng = random.Random(0)
    texts = {}
    expected_ids = {}
    layouts = (
        "source copy",
        "fragments source copy",
        "fragments copy fragments source",
    )
    cases = [
        (layout, edit_types)
        for layout in layouts
        for edit_types in (("replace",), ("replace", "insert", "delete"))
    ]
    for trial, (layout, edit_types) in enumerate(cases * 200):
        source = split_words(random_text(80, f"passage {trial}"))
        copy = apply_random_edits(source, 16, edit_types, rng)
        parts = {
            "source": [source],
            "copy": [copy],
            "fragments": [source[:40], source[20:60], source[40:]],
        }
        for words in (words for name in layout.split() for words in parts[name]):
            padding = split_words(random_text(30, len(texts)))
            texts[len(texts)] = [*padding[:15], *words, *padding[15:]]
        if reference_edit_distance(copy, source) <= len(copy) / 5:
            expected_ids.setdefault((layout, edit_types), set()).add(len(texts) - 1)
    repeats = find_repeats(
        make_documents(spark, [(n, " ".join(words)) for n, words in texts.items()])
    ).collect()
    recall = {
        case: len(expected_ids[case] & {row.doc_id for row in repeats})
        / len(expected_ids[case])
        for case in cases
    }
    assert min(recall.values()) >= 0.9, recall
    assert_passages_match_source(repeats, texts)


def test_short_shared_lines_and_periodic_texts_produce_few_alignment_candidates(
    spark, monkeypatch
):
    original_requests = repeated_passages._requests
    chain_counts = []

    def requests_spy(chains_df, config):
        chain_counts.append(chains_df.count())
        return original_requests(chains_df, config)

    monkeypatch.setattr(repeated_passages, "_requests", requests_spy)
    texts = [
        f"{random_text(15, f'head {n % 20}')} {random_text(90, n)} {random_text(15, f'foot {n % 21}')}"
        for n in range(400)
    ]
    assert find_repeats(
        make_documents(spark, [*texts, f"{random_text(9, 'chant')} " * 500])
    ).isEmpty()
    n_repeated_lines = 2 * len(texts) - 20 - 21
    assert chain_counts[0] < n_repeated_lines / 4


def test_removes_injected_passages_at_exact_boundaries(spark):
    source = split_words(random_text(900, "source"))
    edited = split_words(replace_words(" ".join(source[300:420]), range(25, 120, 25)))
    edited[60:62], edited[10:10] = [], ["one", "more"]
    inserts = [
        source[250:300],
        source[10:59],
        edited,
        [*source[700:760], random_text(30, "own"), *source[600:660]],
    ]
    texts = [
        f"{random_text(20, n)}\n{' '.join(insert)}\n{random_text(20, f'after {n}')}"
        for n, insert in enumerate(inserts)
    ]
    docs_df = make_documents(
        spark,
        [
            " ".join(source),
            *texts,
            f"{random_text(70, 'self')} again {random_text(70, 'self')}",
        ],
    )
    repeats_df = find_repeats(docs_df)
    assert sorted(map(tuple, repeats_df.collect())) == [
        (2, 20, 70, 1, 250, 300, 0),
        (4, 20, 140, 1, 300, 420, 8),
        (5, 20, 80, 1, 700, 760, 0),
        (5, 110, 170, 1, 600, 660, 0),
        (6, 71, 141, 6, 0, 70, 0),
    ]
    cleaned = values(remove_repeats(docs_df, repeats_df), "text", "n_removed_words")
    assert cleaned[:3] == [
        (" ".join(source), 0),
        (f"{random_text(20, 0)}\n{random_text(20, 'after 0')}", 50),
        (texts[1], 0),
    ]


def test_passage_shared_by_all_documents_is_matched_once_per_copy(spark):
    docs_df = make_documents(
        spark,
        [
            f"{random_text(n % 40, n)} start{n} {random_text(55, 'hot')} end{n}"
            for n in range(300)
        ],
    )
    assert values(find_repeats(docs_df), "doc_id", "source_id") == [
        (doc_id, 1) for doc_id in range(2, 301)
    ]


def test_finds_passage_when_all_seeds_first_occur_in_fragments(spark):
    words = split_words(random_text(120, "whole"))
    fragments = [" ".join(words[start : start + 40]) for start in range(0, 81, 20)]
    docs_df = make_documents(
        spark,
        [
            *fragments,
            *(f"{random_text(5, n)} {' '.join(words)} end{n}" for n in (6, 7)),
        ],
    )
    assert list(map(tuple, find_repeats(docs_df).collect())) == [
        (7, 5, 125, 6, 5, 125, 0)
    ]


def test_finds_all_repeated_words_in_overlapping_and_edited_quotations_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(spans, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(0)
    source_text = random_text(1500, "book")
    variants = [
        split_words(replace_words(source_text, rng.sample(range(1500), n_edits)))
        for n_edits in (0, 20, 60)
    ]

    def sample_quotation(max_words):
        start = rng.randrange(1400)
        return rng.choice(variants)[start : start + rng.randint(20, max_words)]

    texts = {
        n: [*sample_quotation(30 + n // 5), f"own{n}", *sample_quotation(30 + n // 5)]
        for n in range(200)
    }
    repeats = find_repeats(
        make_documents(spark, [(n, " ".join(words)) for n, words in texts.items()])
    ).collect()
    assert (
        set()
        < repeated_words(texts)
        <= {(row.doc_id, n) for row in repeats for n in range(row.start, row.end)}
    )
    assert_passages_match_source(repeats, texts)


def test_rejects_min_words_too_small_for_a_seed():
    with pytest.raises(ValueError, match="holds a seed"):
        PassageSettings(min_words=18)


def test_query_removes_every_repeated_window_without_false_positives(spark, data_dir):
    texts = {
        row["doc_id"]: split_words(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    expected = repeated_words(texts)
    rows = queries.texts_without_repeats(spark, data_dir).collect()
    removed = {
        (row.doc_id, n)
        for row in rows
        for span in row.removed_spans
        for n in range(*span)
    }
    assert expected and expected <= removed
    for row in rows:
        remaining_words = [
            word
            for n, word in enumerate(texts[row.doc_id])
            if (row.doc_id, n) not in removed
        ]
        assert split_words(row.text) == remaining_words
    assert_passages_match_source(
        find_repeats(queries.read_table(spark, data_dir, "documents")).collect(), texts
    )


def test_preserves_columns_and_removes_only_repeats_from_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (8, random_text(30_000, "long")[-999:]),
        (9, random_text(80, "twice")),
        (10, "spam " * 300),
    ]
    rows += [(-5, random_text(60, 1)), (11, random_text(60, 1))]
    docs_df = make_documents(spark, rows)
    cleaned_df = remove_repeats(docs_df, find_repeats(docs_df))
    assert cleaned_df.columns == [
        *COLUMNS,
        "removed_spans",
        "n_removed_words",
        "shares_passage",
    ]
    assert values(cleaned_df.filter(~cleaned_df.shares_passage), "doc_id") == [
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        6,
    ]
    assert cleaned_df.count() == len(rows)
    texts = {row[0]: row[1] for row in rows}
    changed = {
        doc_id: text
        for doc_id, text in values(cleaned_df, "doc_id", "text")
        if text != texts[doc_id]
    }
    assert len(split_words(changed.pop(8))) <= 1 and changed == {
        9: "",
        11: "",
        2**63 - 1: "",
    }


def test_rejects_conflicting_texts_for_same_doc_id(spark):
    with pytest.raises(ValueError, match="doc_id 2"):
        find_repeats(
            make_documents(
                spark,
                [
                    (1, random_text(80, 1)),
                    (2, random_text(80, 1)),
                    (2, random_text(90, 2)),
                ],
            )
        )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert remove_repeats(docs_df, find_repeats(docs_df)).isEmpty()
