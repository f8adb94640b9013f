"""Test word splitting, batching, row indexing and connected components against reference results."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricemend.llm import frames
from pricemend.llm.batches import rebatch_by_text_size, rebatch_on_key_boundaries
from pricemend.llm.components import connected_components
from pricemend.llm.words import Words
from pricemend.sources.workspace import create_local_df
from tests.helpers import values
from tests.llm.corpora import COLUMNS, make_documents, split_words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aaaaaaaabé\x00  \n\x0b\x1c", max_size=60), min_size=1)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    expected = [split_words(text) for text in texts]
    assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
    pairs = set(zip(words.hashes().tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({word for _, word in pairs})
        == len({word_hash for word_hash, _ in pairs})
    )


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatching_never_splits_key_across_batches(keys, batch_size):
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_on_key_boundaries(batches, "key")
    ]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_rebatching_bounds_batch_size_without_splitting_texts():
    texts = ["a" * 300, None, "b" * 5000, "", "c" * 300] * 5
    chunks = [
        chunk["text"].to_pylist()
        for chunk in rebatch_by_text_size([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) < 1000 for chunk in chunks)


def test_global_index_is_contiguous_across_partitions(spark):
    df = spark.range(0, 500, 1, 5).selectExpr(
        "id * 37 % 500 AS part", "'stale' AS place"
    )
    assert values(frames.with_global_index(df, "place", "part"), "part", "place") == [
        (n, n) for n in range(500)
    ]


def test_buckets_follow_storage_order_regardless_of_file_size(spark):
    df = spark.range(0, 100, 1, 7).selectExpr(
        "id", "repeat(uuid(), int(id)) AS first", "'stale' AS span"
    )
    bucketed_df = frames.bucket_by_storage_order(
        frames.stage(df).repartition(3), "span", 4
    )
    assert (bucketed_df.columns, values(bucketed_df, "id", "span")) == (
        df.columns,
        [(n, n // 25) for n in range(100)],
    )
    unstaged_bucketed_df = frames.bucket_by_storage_order(df.orderBy(-df.id), "span", 4)
    assert values(unstaged_bucketed_df, "span") == [3 - n // 25 for n in range(100)]


def test_sums_vectors_over_all_partitions(spark):
    def generate_vectors(batches):
        return (
            np.arange(5000.0) * row_id
            for batch in batches
            for row_id in batch["id"].to_pylist()
        )

    total = frames.sum_over_partitions(spark.range(0, 4, 1, 6), generate_vectors, 5000)
    np.testing.assert_allclose(total, 6 * np.arange(5000.0))


def test_filter_by_ids_returns_same_rows_with_broadcast_or_shuffle_join(
    spark, monkeypatch
):
    docs_df = make_documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    ids_df = make_documents(spark, [(2, ""), (None, "")])
    for limit in (100, 0):
        monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", limit)
        unmatched_df = frames.filter_by_ids(docs_df, ids_df, keep=False)
        assert (unmatched_df.columns, values(unmatched_df, "text", order="text")) == (
            COLUMNS,
            ["a", "c"],
        )


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 530)),
        (7, 7),
        (8, None),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "one long, other long")
    )
    expected = {node: 100 for node in range(101, 140)} | {
        node: 500 for node in [*range(501, 530), 900]
    }
    assert values(components_df, "node", "root") == sorted(expected.items())
