"""Test curriculum mixing against hand-computed targets and its weight schedules."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from pricemend.llm import queries
from pricemend.llm.curriculum import (
    MixSettings,
    sort_by_training_order,
    mix_documents,
    plan_mix,
    assign_training_positions,
    word_count,
)
from pricemend.sources.workspace import create_local_df, get_shared_folder
from tests.helpers import values
from tests.llm.corpora import (
    COLUMNS,
    make_documents,
    edge_case_rows,
    read_table_rows,
    split_words,
)


def make_mix_plan(spark, rows, weights, **settings):
    schedule_df = create_local_df(
        spark, weights.items(), "source string, weights array<double>"
    )
    return plan_mix(
        make_documents(spark, rows),
        word_count(col("text")),
        schedule_df,
        MixSettings(**settings),
    )


def make_single_word_rows(**counts):
    return [(n, "w", source) for n, source in enumerate(Counter(counts).elements())]


def test_redistributes_excess_budget_from_capped_sources(spark):
    plan_df = make_mix_plan(
        spark,
        make_single_word_rows(a=10, b=30, c=160, d=40),
        {"a": [3], "b": [2], "c": [1], "d": [0]},
    )
    epochs = size("times")
    sources_df = plan_df.groupBy("source", "target").agg(
        F.sum(epochs).alias("n"), F.max(epochs).alias("most")
    )
    assert values(sources_df, "target", "n", "most") == [
        (30, 30, 3),
        (90, 90, 3),
        (120, 120, 1),
        (0, 0, 0),
    ]


def test_sources_track_cumulative_demand_regardless_of_row_order(spark):
    rows = make_single_word_rows(rising=400, level=400, late=400)
    weights = {"rising": [0, 2], "level": [1], "late": [0, 0, 4]}
    plan_df = make_mix_plan(spark, rows, weights)
    stream = values(
        assign_training_positions(plan_df),
        "position",
        "doc_id",
        "source",
        "time",
        order="position",
    )
    assert [position for position, *_ in stream] == list(range(1200))
    for progress in (0.25, 0.5, 0.8):
        expected = {
            "rising": 400 * progress**2,
            "level": 400 * progress,
            "late": 400 * max(2 * progress - 1, 0) ** 2,
        }
        actual = Counter(
            source for _, _, source, _ in stream[: round(sum(expected.values()))]
        )
        assert {source: actual[source] for source in expected} == pytest.approx(
            expected, abs=1
        )
    rerun_rows = sort_by_training_order(
        make_mix_plan(spark, rows[::-1], weights)
    ).collect()
    assert [(row.doc_id, row.time) for row in rerun_rows] == [
        (doc_id, time) for _, doc_id, _, time in stream
    ]


def test_oversized_budget_repeats_every_document_for_max_epochs(spark):
    plan_df = make_mix_plan(
        spark,
        make_single_word_rows(a=3, b=5),
        {"a": [1], "b": [7]},
        budget=9.0,
        max_epochs=2,
    )
    assert values(plan_df, size("times")) == [2] * 8


def test_query_meets_each_target_within_half_a_document(spark, data_dir):
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_table_rows(data_dir, "documents")
    }
    rows = queries.curriculum_mix(spark, data_dir).collect()
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(
        row.taken == len(row.positions) * row.size <= 3 * row.size for row in rows
    )
    weights = {
        source: n % 3 + 1
        for n, source in enumerate(sorted({row.source for row in rows}))
    }
    for source, weight in weights.items():
        source_rows = [row for row in rows if row.source == source]
        target = sum(sizes.values()) * weight / sum(weights.values())
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sum(row.size for row in source_rows),
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_query_caps_small_sources_at_three_epochs_and_orders_by_inverse_cumulative_demand(
    spark, tmp_path
):
    make_documents(spark, make_single_word_rows(a=171, b=22, c=7)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.curriculum_mix(spark, str(tmp_path)).collect()
    targets, time_grid, expected = (
        {"a": 113, "b": 66, "c": 21},
        np.linspace(0, 1, 10**6),
        [],
    )
    for (source, target), weights in zip(targets.items(), queries.WEIGHT_SCHEDULES):
        demand = np.cumsum(np.interp(time_grid, [0, 0.5, 1], weights))
        expected += [
            (time, source)
            for time in np.interp(
                np.arange(0.5, target), demand * target / demand[-1], time_grid
            )
        ]
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    actual = sorted(
        (position, row.source) for row in rows for position in row.positions
    )
    assert actual == list(enumerate(source for _, source in sorted(expected)))


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents(
        spark, [(n, "w", source) for n, source in enumerate([None, "é", "a", "Z", "a"])]
    )
    source_weights = dict(
        values(queries.round_robin_schedule(docs_df), "source", "weights")
    )
    assert [
        queries.WEIGHT_SCHEDULES.index(tuple(source_weights[source]))
        for source in ("Z", "a", "é", None)
    ] == [0, 1, 2, 0]


def test_plan_includes_every_edge_case_row(spark):
    plan_df = make_mix_plan(
        spark,
        edge_case_rows(),
        {None: [1], "web": [None, -1, 5], "books": [], "absent": [9]},
    )
    assert plan_df.columns == [*COLUMNS, "source_size", "target", "times"]
    actual = values(plan_df, "doc_id", "size", size("times"))
    assert len(actual) == len(edge_case_rows()) and actual.count((7, 80, 3)) == 2
    assert {(None, 80, 3), (1, 0, 0), (2, 0, 0), (5, 30_000, 0)} < set(actual)


def test_mix_documents_matches_full_row_plan_and_leaves_only_positions_on_disk(spark):
    rows = [
        *edge_case_rows(),
        (None, "no id either", "books"),
        (8, "one text", "web"),
        (8, "and another text", "web"),
    ]
    weights = {None: [1], "web": [3, 1], "books": [1, 9]}
    scratch_dir = Path(get_shared_folder(spark))
    schedule_df = create_local_df(
        spark, weights.items(), "source string, weights array<double>"
    )
    paths_before = set(scratch_dir.glob("pricemend/*"))
    mixed_df = mix_documents(
        make_documents(spark, rows), word_count(col("text")), schedule_df
    )
    assert len(set(scratch_dir.glob("pricemend/*")) - paths_before) == 1
    actual = mixed_df.collect()
    expected = sort_by_training_order(make_mix_plan(spark, rows, weights)).collect()
    assert mixed_df.columns == COLUMNS and actual == [
        (*row[:3], *COLUMNS[3:]) for row in expected
    ]


def test_empty_input_or_texts_produce_no_training_positions(spark):
    for rows in ([], [None, ""]):
        assert assign_training_positions(
            make_mix_plan(spark, rows, {"web": [1]})
        ).isEmpty()
