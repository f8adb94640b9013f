"""Tests that outputs are published atomically and existing files are never deleted."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import udf

from pricemend.operators.checks import DataCheckError, expect_unique_key
from pricemend.session import run_concurrently
from pricemend.sources import files, published, workspace
from pricemend.sources.published import MergeOnReadTable, NotPublishedError, Table
from tests.helpers import values


def make_key_partition_df(spark, *records):
    return workspace.create_local_df(spark, records, "key bigint, part int")


def test_interrupted_write_is_not_visible(spark, tmp_path):
    root = str(tmp_path)
    with published.new_version(spark, root) as draft:
        draft.notes["run"] = 1
    with pytest.raises(KeyboardInterrupt), published.new_version(spark, root) as draft:
        make_key_partition_df(spark, (1, 1)).write.parquet(draft.folder)
        raise KeyboardInterrupt
    assert published.current_version(spark, root).notes == {"run": 1}
    with published.new_version(spark, root) as draft:
        draft.notes["run"] = 3
    assert published.current_version(spark, root).notes == {"run": 3}


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(NotPublishedError):
        Table(spark, f"{tmp_path}/absent").read()


def test_failed_check_preserves_previous_rows_and_metadata(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_key_partition_df(spark, (1, 1)), step=1)
    for invalid_df in (
        make_key_partition_df(spark, (2, 1), (2, 2)),
        make_key_partition_df(spark, (None, 1)),
    ):
        with pytest.raises(DataCheckError, match="key"):
            table.replace(invalid_df, lambda df: expect_unique_key(df, ["key"]), step=2)
    assert (values(table.read(), "key"), table.note("step")) == ([1], 1)


def test_replace_partitions_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = Table(spark, str(tmp_path), "part")
    table.replace(make_key_partition_df(spark, (1, 1), (2, 2), (3, 3), (4, 11)))
    untouched_files = set(table.read([3, 11]).inputFiles())
    paths_before = set(tmp_path.rglob("*"))
    table.replace_partitions(make_key_partition_df(spark, (5, 1)), [1, 2])
    table.append(make_key_partition_df(spark, (6, 3)))
    assert values(table.read(), "key", "part") == [(3, 3), (4, 11), (5, 1), (6, 3)]
    assert untouched_files < set(table.read().inputFiles())
    assert paths_before < set(tmp_path.rglob("*"))


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_append_keeps_all_rows_and_bounds_folder_count(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(published, "MAX_FOLDERS", 3)
    table = Table(spark, str(tmp_path), partition_by)
    for key in range(9):
        table.append(make_key_partition_df(spark, (key, key // 6)))
        assert len(table.folders()) <= (6 if partition_by and key >= 6 else 3)
    assert values(table.read(), "key", "part") == [(key, key // 6) for key in range(9)]


def test_compaction_bounds_write_amplification():
    rewrite_counts = {}
    for append_id in range(100_000):
        compacted, new_counts = published._plan_compaction(
            list(rewrite_counts), rewrite_counts
        )
        rewrite_counts = {
            name: n for name, n in rewrite_counts.items() if name not in compacted
        } | {str(append_id): new_counts[""]}
        assert len(rewrite_counts) <= published.MAX_FOLDERS and new_counts[""] <= 12


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(make_key_partition_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="columns"):
        table.append(make_key_partition_df(spark, (2, 2)).drop("part"))


def test_concurrent_write_conflict_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another job"):
        table.append(
            make_key_partition_df(spark, (1, 1)),
            lambda _: table.append(make_key_partition_df(spark, (2, 2))),
        )
    assert values(table.read(), "key") == [2]


def test_merge_on_read_appends_updates_and_compacts_periodically(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("key").max("part").toDF("key", "part")

    merge_table = MergeOnReadTable(
        Table(spark, str(tmp_path)), get_max_per_key, fold_every=2
    )
    row_counts = []
    merge_table.update(make_key_partition_df(spark, *((n, 0) for n in range(99))))
    for step in range(1, 5):
        merge_table.update(make_key_partition_df(spark, (5, step)))
        row_counts.append(merge_table.table.read().count())
    assert row_counts == [100, 101, 99, 100]
    assert values(merge_table.read(), "part") == [4 * (n == 5) for n in range(99)]


def test_current_version_lookup_does_not_scan_all_versions(
    spark, tmp_path, monkeypatch
):
    for version in range(1, 101):
        with published.new_version(spark, str(tmp_path)) as draft:
            draft.notes["number"] = version
        assert published.current_version(spark, str(tmp_path)).notes == {
            "number": version
        }
    original_locate, accessed_paths = files.locate, []
    monkeypatch.delattr(files, "list_names")
    monkeypatch.setattr(
        files,
        "locate",
        lambda spark, path: accessed_paths.append(path) or original_locate(spark, path),
    )
    assert published.current_version(spark, str(tmp_path)).notes == {"number": 100}
    assert len(accessed_paths) < 20


@pytest.mark.parametrize("n_rows", [3, 1500])
def test_materialize_small_evaluates_input_once(spark, n_rows):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: call_count.add(1) or value, "long")
    assert (
        workspace.materialize_small(
            spark.range(n_rows).select(counting_udf("id").alias("id"))
        )
        .distinct()
        .count()
        == n_rows
    )
    assert call_count.value == n_rows


def test_materialize_writes_to_configured_shared_folder(spark):
    (file_url,) = workspace.materialize(
        make_key_partition_df(spark, (1, 1))
    ).inputFiles()
    assert spark.conf.get(workspace.SHARED_FOLDER_SETTING) in file_url


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path):
    def write_scratch_file():
        (url,) = workspace.materialize(
            make_key_partition_df(spark, (1, 1))
        ).inputFiles()
        return url

    existing_file = write_scratch_file()
    output_table = Table(spark, str(tmp_path))
    with workspace.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        output_table.replace(spark.read.parquet(*scoped_files))
    assert [files.exists(spark, url) for url in (existing_file, *scoped_files)] == [
        True,
        False,
        False,
    ]
    assert output_table.read().count() == 2


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
