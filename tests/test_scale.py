"""Tests for physical plans: column pruning, predicate pushdown, skew handling and disallowed operators."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pricemend.operators import price_moves
from pricemend.operators.attributes import get_latest_attributes
from pricemend.operators.skew import dispatch_by_group_size, join_lookup
from pricemend.queries import calibration, evaluation, features, preparation, statistics
from pricemend.queries import price_moves as price_queries
from pricemend.sources import tables
from tests.helpers import assert_same_rows, capture_time, captures, values


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def make_skewed_df(session, n_rows):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    return session.range(0, n_rows, 1, 8).select(
        "id", when(col("id") > 1, key).alias("key")
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.cap_price_outliers,
        preparation.training_split,
        statistics.brand_vocabulary,
        statistics.variant_price_stats,
        features.temporal_features,
        features.point_in_time_stats,
        calibration.apply_calibration,
        calibration.anchor_leave_one_out,
        evaluation.error_metrics,
        price_queries.interpolate_after_recovery,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    split_spark, small_dir, plan_of, query
):
    plan = plan_of(query(split_spark, small_dir))
    assert not re.findall("Python|InPandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_scan_prunes_columns_and_pushes_down_filters(spark, small_dir, plan_of):
    plan = plan_of(statistics.category_price_stats(spark, small_dir), "formatted")
    assert "ReadSchema: struct<price:bigint,cat_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(cat_id)]" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(preparation.sample_daily_anchors(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


def test_non_broadcast_lookup_uses_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = make_skewed_df(session, 90_000)
    totals_df = (
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    assert len(totals_df.collect()) == 60_001
    assert "skew=true" in plan_of(totals_df)


def test_only_oversized_groups_use_large_group_path(split_spark):
    routed_df = dispatch_by_group_size(
        make_skewed_df(split_spark, 300),
        ["key"],
        small=lambda df: df.withColumn("route", lit("small")),
        large=lambda df: df.withColumn("route", lit("large")),
    )
    counts_df = routed_df.groupBy("route").agg(
        count("*").alias("n"), F.max("key").alias("key")
    )
    assert values(counts_df, "route", "n", "key") == [
        ("large", 99, 0),
        ("small", 201, 299),
    ]


def test_splitting_skewed_variants_preserves_price_spells(spark, split_spark, data_dir):
    unsplit_df, split_df = (
        tables.price_history(session, data_dir) for session in (spark, split_spark)
    )
    assert_same_rows(
        price_moves.price_spells(split_df), price_moves.price_spells(unsplit_df)
    )


def test_latest_attributes_drops_older_captures_before_shuffle(spark, plan_of):
    captures_df = captures(
        spark,
        {"captured_at": capture_time(0), "cat_id": 9, "brand": "z"},
        {"captured_at": capture_time(1), "cat_id": 8, "brand": "a"},
        {"captured_at": capture_time(2), "cat_id": 7},
        {"captured_at": capture_time(2), "cat_id": 5},
    )
    tied_df = captures_df.union(captures_df.withColumn("cat_id", col("cat_id") + 1))
    assert values(
        get_latest_attributes(tied_df), "last_captured_at", "cat_id", "brand"
    ) == [(capture_time(2), 6, "a")]
    assert re.search(
        r"WindowGroupLimit .* 1, Partial", plan_of(get_latest_attributes(tied_df))
    )
