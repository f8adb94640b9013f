"""Tests for training tiers on packed rows, the code path used for large histories."""

import gc
import pickle
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import pytest

from pricemend.models import boosting, growing, packing, parking
from pricemend.models.boosting import TrainingRows
from pricemend.models.saved_trees import read_trees
from pricemend.models.settings import TierSettings
from pricemend.models.tier import Tier
from pricemend.session import limit_codegen_method_size
from pricemend.sources.workspace import scratch_scope, get_shared_folder
from tests.helpers import assert_same_rows, simulate_crash, values

FEATURES = ["model_price_median", "has_promotion", "hour", "month", "shop_rating"]
SETTINGS = TierSettings(
    tree_budget=4,
    max_depth=3,
    learning_rate=0.5,
    min_leaf_rows=30,
    patience=20,
    block_trees=2,
)


@pytest.fixture(scope="module")
def matrix(spark):
    return spark.range(3000).selectExpr(
        "id AS row_id",
        "id % 5 = 0 AS is_early_stop",
        "exp(5 + id % 41 / 40) AS model_price_median",
        "id % 2 AS has_promotion",
        "pmod(hash(id), 24) AS hour",
        "3 AS month",
        "if(id % 7 < 3, NULL, id % 7) AS shop_rating",
        "log1p(model_price_median) - 0.3 * has_promotion + if(shop_rating IS NULL, 0.4, 0) + hour / 50"
        " + pmod(hash(id, 1), 100) / 1e3 AS log_price",
    )


@pytest.fixture(scope="module")
def packed(matrix):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
        return TrainingRows.assemble(matrix, FEATURES)


def test_each_round_resamples_rows_and_respects_min_leaf_rows(spark, packed, tmp_path):
    blocks = boosting.fit_boosted_trees(
        packed, replace(SETTINGS, min_leaf_rows=300), str(tmp_path)
    )
    trees = [tree for block in blocks for tree in read_trees(spark, block.folder)]
    sample_sizes = [tree[""].n_rows for tree in trees]
    assert (
        sample_sizes == pytest.approx([0.8 * packed.n_fit] * 4, rel=0.04)
        and len(set(sample_sizes)) > 1
    )
    assert (
        min(node.n_rows for tree in trees for node in tree.values()) >= 300
        and min(map(len, trees)) > 3
    )


def test_interrupted_fit_resumes_to_same_tier_with_different_partitioning(
    spark, matrix, packed, tmp_path, monkeypatch
):
    initial_checkpoints = set(Path(get_shared_folder(spark)).glob("*/rdd-*"))
    baseline_tier = Tier.fit(packed, SETTINGS, f"{tmp_path}/whole")
    original_grow = growing.TreeGrower.grow
    start_rounds = []

    def fail_once(grower, n_trees):
        start_rounds.append(grower.n_done)
        return (simulate_crash if start_rounds == [0, 2] else original_grow)(
            grower, n_trees
        )

    monkeypatch.setattr(growing.TreeGrower, "grow", fail_once)
    monkeypatch.setattr(growing, "_MIN_ROWS_PER_TASK", 500)
    monkeypatch.setattr(growing, "_ROUNDS_PER_CHECKPOINT", 3)
    with pytest.raises(ConnectionError):
        Tier.fit(packed, SETTINGS, f"{tmp_path}/stopped")
    resumed_tier = Tier.fit(packed, SETTINGS, f"{tmp_path}/stopped")
    assert start_rounds == [0, 2, 2] and resumed_tier.curve == pytest.approx(
        baseline_tier.curve, rel=1e-12
    )
    assert_same_rows(resumed_tier.score(matrix, "s"), baseline_tier.score(matrix, "s"))
    validation_mae = (
        resumed_tier.score(matrix.filter("is_early_stop"), "s")
        .selectExpr("avg(abs(s - log_price))")
        .first()[0]
    )
    assert validation_mae == pytest.approx(min(baseline_tier.curve), abs=1e-9)
    assert set(Path(get_shared_folder(spark)).glob("*/rdd-*")) == initial_checkpoints


def test_tiers_reuse_precomputed_bundles(packed, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "bundled", None)
    for learns_unseen in (False, True):
        settings = replace(SETTINGS, tree_budget=1, learns_unseen=learns_unseen)
        assert (
            len(
                boosting.error_curve(
                    boosting.fit_boosted_trees(packed, settings, str(tmp_path))
                )
            )
            == 1
        )


def test_caches_only_residuals_and_deletes_mmap_files_on_scope_exit(
    spark, matrix, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
    initial_scratch_dirs = set(
        Path(get_shared_folder(spark)).glob("pricemend/scratch-*")
    )
    with scratch_scope(spark):
        rows = TrainingRows.assemble(matrix, FEATURES)
        with closing(
            growing.TreeGrower(rows.chunks, rows.n_fit, rows.binning, SETTINGS)
        ) as grower:
            grower.grow(1)
            assert len(pickle.dumps(grower._cached[-1].collect())) < 9 * matrix.count()
    assert (
        set(Path(get_shared_folder(spark)).glob("pricemend/scratch-*"))
        == initial_scratch_dirs
    )


def test_cache_fallback_produces_same_trees_as_mmap(
    spark, matrix, packed, tmp_path, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(boosting, "mounted_path", lambda *_: None)
    rows_by_mode = {"mapped": packed, "cached": TrainingRows.assemble(matrix, FEATURES)}
    blocks = [
        boosting.fit_boosted_trees(
            rows_by_mode[mode], replace(SETTINGS, tree_budget=2), f"{tmp_path}/{mode}"
        )
        for mode in rows_by_mode
    ]
    expected, actual = (read_trees(spark, block.folder) for (block,) in blocks)
    assert actual == expected


def test_training_worker_excludes_loaded_modules_from_gc(spark):
    def count_gc_objects(_):
        list(parking.load_chunks([]))
        return len(gc.get_objects())

    assert (
        max(spark.sparkContext.parallelize(range(2), 2).map(count_gc_objects).collect())
        <= 20_000
    )


def test_unbundled_rows_are_not_materialized_between_packing_and_bundling(
    spark, matrix, packed
):
    file_dfs = [spark.read.parquet(path) for path in packed.rows.inputFiles()]
    chunks = [
        chunk for df in file_dfs if "codes" in df.columns for chunk in df.collect()
    ]
    assert 0 < sum(len(chunk.labels) // 8 for chunk in chunks) < matrix.count() / 10


def test_skewed_chunks_are_balanced_across_tasks():
    costs = dict(zip("abcdefg", [1, 6, 1, 3, 2, 3, 2]))
    task_by_chunk = growing._assign_chunks_to_tasks(costs, 3)
    assert [
        sum(costs[name] for name in costs if task_by_chunk[name] == task)
        for task in range(3)
    ] == [6, 6, 6]


def test_codegen_method_limit_is_temporary_and_applies_only_when_unset(spark):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(config_key)
    with limit_codegen_method_size(session):
        with limit_codegen_method_size(session):
            pass
        assert session.conf.get(config_key) == "8000"
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "9000")
    with limit_codegen_method_size(session):
        assert session.conf.get(config_key) == "9000"
    assert session.conf.get(config_key) == "9000"
