"""Test line deduplication against Python and SQL reference implementations. All texts here are synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from pricemend.llm import common_lines, hot_keys, queries
from pricemend.llm.common_lines import drop_common_lines
from tests.helpers import assert_same_rows, values
from tests.llm.corpora import COLUMNS, make_documents, edge_case_rows, random_text


def reference_line_removal(rows, min_documents):
    def normalize_lines(text):
        return [line.encode().strip().lower() for line in text.split("\n")]

    rows = [(doc_id, text or "") for doc_id, text, *_ in rows]
    doc_counts = Counter(
        key for _, text in set(rows) for key in set(normalize_lines(text)) if key
    )
    for doc_id, text in rows:
        dropped_indices = [
            n
            for n, key in enumerate(normalize_lines(text))
            if doc_counts[key] >= min_documents
        ]
        kept_lines = [
            line
            for line, key in zip(text.split("\n"), normalize_lines(text))
            if doc_counts[key] < min_documents
        ]
        yield doc_id, "\n".join(kept_lines), len(kept_lines) + len(
            dropped_indices
        ), dropped_indices


def assert_matches_reference(spark, rows, min_documents):
    cleaned_df = drop_common_lines(make_documents(spark, rows), min_documents)
    actual = values(cleaned_df, "doc_id", "text", "n_lines", "dropped_lines")
    assert cleaned_df.columns == [*COLUMNS, "n_lines", "dropped_lines"]
    assert sorted(actual, key=repr) == sorted(
        reference_line_removal(rows, min_documents), key=repr
    )


def test_drops_lines_that_reach_document_frequency_threshold(spark):
    texts = [
        "Menu\r\n\nÉté\nown\nown\nown",
        " MENU\x0b\n\nété\nrare",
        "rare\n\nmenu\nÉté\n",
        "menu",
        "\xa0menu",
    ]
    assert values(
        drop_common_lines(make_documents(spark, texts), 3), "text", "dropped_lines"
    ) == [
        ("\nÉté\nown\nown\nown", [0]),
        ("\nété\nrare", [0]),
        ("rare\n\nÉté\n", [2]),
        ("", [0]),
        ("\xa0menu", []),
    ]


@pytest.mark.parametrize("broadcast_limit", [10, 10**6])
def test_skewed_lines_match_reference_with_broadcast_or_shuffle_join(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(common_lines, "MAX_BROADCAST_IDS", broadcast_limit)
    rng = random.Random(0)
    line_pool = [
        *["Accept all cookies"] * 80,
        "",
        " ",
        *(random_text(3, n) for n in range(150)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))) for _ in range(300)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 10)


def test_edge_case_rows_preserve_columns_and_duplicates_count_once(spark):
    long_text = "\n".join(["x", *map(str, range(5))] * 20_000)
    assert_matches_reference(
        spark,
        [*edge_case_rows(), (8, long_text), (None, "1\nother"), (4, "the same id\n2")],
        2,
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 1)


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries.COMMON_LINE_COUNTS_SQL))
    assert any(expected["n_dropped"].to_pylist())
    assert_same_rows(queries.common_line_counts(spark, data_dir), expected)
