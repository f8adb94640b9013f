"""Test the corpus pipeline from documents to token shards, checking the output of each stage."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricemend.llm.frames import stage
from pricemend.sources.workspace import get_shared_folder
from tests.llm.corpora import (
    COLUMNS,
    make_documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    split_words,
)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    shard_index = corpus_pipeline.run(spark, data_dir).collect()
    run_dir = max(
        Path(get_shared_folder(spark)).glob("pricemend/corpus-pipeline-*"),
        key=os.path.getmtime,
    )
    filtered, deduped, clean, mixed = (
        pq.read_table(run_dir / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    originals = {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
    assert all(
        row == originals[row["doc_id"]] for row in filtered + deduped + clean + mixed
    )

    filtered_ids, deduped_ids, clean_ids, mixed_ids = (
        {row["doc_id"] for row in rows} for rows in (filtered, deduped, clean, mixed)
    )
    assert mixed_ids < clean_ids < deduped_ids < filtered_ids
    labels = read_table_rows(data_dir, "labels")
    assert sum(
        (row["doc_id"] in filtered_ids) == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    assert len({row["text"] for row in deduped}) == len(deduped)
    items = [row["text"] for row in read_table_rows(data_dir, "benchmark")]
    assert clean_ids == {
        row["doc_id"]
        for row in deduped
        if not any(item in row["text"] for item in items)
    }
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows) for rows in (clean, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.03) and len(mixed) > len(
        mixed_ids
    )
    written_counts = Counter(
        doc_id
        for row in shard_index
        for doc_id, start in zip(row.doc_ids, row.doc_starts)
        if start >= 0
    )
    assert written_counts == Counter(row["doc_id"] for row in mixed)

    read_order = [
        doc_id
        for row in sorted(shard_index)
        for doc_id, start in zip(row.doc_ids, row.doc_starts)
        if start >= 0
    ]
    phases = [
        position * corpus_pipeline.CURRICULUM_PHASES // len(mixed)
        for position in range(len(mixed))
    ]
    assert Counter(zip(phases, read_order)) == Counter(
        zip(phases, (row["doc_id"] for row in mixed))
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_and_empty_inputs_with_extra_columns(
    spark, small_dir, rows
):
    *transforms, (_, write_shards) = corpus_pipeline.STAGES
    for _, transform in transforms:
        result_df = stage(transform(spark, make_documents(spark, rows), small_dir))
        assert (result_df.columns, result_df.isEmpty()) == (COLUMNS, not rows)
    assert write_shards(spark, make_documents(spark, rows), small_dir).isEmpty() == (
        not rows
    )


def test_stages_retain_expected_edge_case_rows(spark, small_dir):
    def count_output_ids(transform, rows):
        return Counter(
            row.doc_id
            for row in transform(
                spark, make_documents(spark, rows), small_dir
            ).collect()
        )

    input_counts = Counter(doc_id for doc_id, *_ in edge_case_rows())
    contaminated_rows = [
        (
            8,
            f"{random_text(30_000, 'other')} {read_table_rows(small_dir, 'benchmark')[0]['text']}",
            None,
        )
    ] * 2
    assert count_output_ids(
        corpus_pipeline.drop_near_duplicates, edge_case_rows()
    ) == input_counts - Counter([2, 3, 7])
    assert (
        count_output_ids(
            corpus_pipeline.decontaminate_documents,
            edge_case_rows() + contaminated_rows,
        )
        == input_counts
    )
    upsampled_counts = Counter([None, -(2**63), 6, 7, 7, 2**63 - 1] * 3)
    assert count_output_ids(
        corpus_pipeline.mix_sources, [row for row in edge_case_rows() if row[0] != 4]
    ) == upsampled_counts + Counter([5])
    unlabelled_rows = [
        (doc_id and -abs(doc_id), *rest) for doc_id, *rest in edge_case_rows()
    ]
    assert (
        count_output_ids(corpus_pipeline.filter_by_quality, unlabelled_rows).total()
        == input_counts.total()
    )


def test_directly_chained_stages_preserve_curriculum_phases(spark, small_dir):
    mixed_df = corpus_pipeline.mix_sources(
        spark, make_documents(spark, [random_text(5, n) for n in range(64)]), small_dir
    )
    order = [row.doc_id for row in mixed_df.collect()]
    index_df = corpus_pipeline.write_token_shards(spark, mixed_df, small_dir)
    assert [set(row.doc_ids) for row in sorted(index_df.collect())] == [
        set(order[n : n + 4]) for n in range(0, 64, 4)
    ]
