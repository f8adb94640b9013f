"""Test exact deduplication against reference SQL and hand-computed results."""

import hashlib
import re
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

from pricemend.llm import exact_duplicates, queries
from pricemend.llm.exact_duplicates import group_exact_duplicates, remove_whitespace
from tests.helpers import assert_same_rows, values
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    random_text,
    read_table_rows,
)


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL))
    assert_same_rows(queries.exact_duplicate_groups(spark, data_dir), expected)


def test_query_matches_python_reference(spark, small_dir):
    groups = defaultdict(list)
    for row in read_table_rows(small_dir, "documents"):
        groups[b"".join(row["text"].encode().split())].append(
            (-len(row["text"]), row["doc_id"])
        )
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    ]
    assert sorted(
        map(tuple, queries.exact_duplicate_groups(spark, small_dir).collect())
    ) == sorted(expected)


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    docs_df = make_documents(spark, ["ab", "a b", "a\tb", "a b", "AB"])
    result_df = group_exact_duplicates(
        docs_df, remove_whitespace(col("text")), length("text")
    )
    assert values(result_df, "keep_id", "group_size") == [
        (2, 3),
        (2, 3),
        (2, 3),
        (4, 1),
        (5, 1),
    ]
    assert values(result_df, "text_sha256")[1] == hashlib.sha256(b"ab").hexdigest()


@pytest.mark.parametrize("n_ranges", [1, 13])
def test_groups_hot_key_and_shared_prefix_texts_across_range_partitions(
    spark, n_ranges
):
    texts = [
        "hot" if n % 3 == 0 else f"{random_text(20, 'opening')} {n % 50}"
        for n in range(1, 601)
    ]
    expected = [
        (texts.index(text) + 1, texts.count(text), texts.index(text) == n)
        for n, text in enumerate(texts)
    ]
    result_df = group_exact_duplicates(make_documents(spark, texts), n_ranges=n_ranges)
    assert values(result_df, "keep_id", "group_size", "kept") == expected


def test_shuffles_texts_once_and_spreads_hot_key_across_partitions(
    spark, monkeypatch, capsys
):
    staged_dfs = []
    monkeypatch.setattr(
        exact_duplicates, "stage", lambda df: staged_dfs.append(df) or df
    )
    group_exact_duplicates(make_documents(spark, ["same"] * 600), n_ranges=6)
    staged_dfs[0].explain()
    assert re.findall("Exchange|Python|Arrow", capsys.readouterr().out) == ["Exchange"]
    assert max(values(staged_dfs[0].groupBy("part").count(), "count")) < 150


def test_assigns_group_to_every_edge_case_row(spark):
    result_df = group_exact_duplicates(
        make_documents(spark, edge_case_rows()), remove_whitespace(col("text"))
    )
    rows = values(result_df, "doc_id", "keep_id", "group_size", "kept")
    assert len(rows) == len(edge_case_rows())
    assert {
        (None, None, 1, True),
        (3, 1, 3, False),
        (7, 7, 2, True),
        (7, 7, 2, False),
    } < set(rows)


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(make_documents(spark, [])).isEmpty()
