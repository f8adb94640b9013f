"""Tests that samples have an exact size, are uniform, and depend only on the seed and row IDs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from pricemend.operators import cleaning, sampling
from pricemend.queries import preparation
from pricemend.sources import tables
from tests.helpers import (
    assert_same_rows,
    capture_time,
    captures,
    sql,
    query_scalar,
    values,
)


@pytest.mark.parametrize("folder", ["small_dir", "data_dir", "odd_dir"])
def test_split_holds_out_last_priced_day_with_exact_sample_sizes(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    split_table = preparation.training_split(spark, data_dir).toArrow()
    expected_sql = """
        SELECT row_id, CAST(captured_at AS DATE) AS capture_date,
               CASE WHEN capture_date = max(capture_date) OVER () THEN 'validation'
                    ELSE 'training' END AS split
        FROM price_history WHERE price IS NOT NULL"""
    assert_same_rows(
        split_table.select(["row_id", "capture_date", "split"]),
        sql(data_dir, expected_sql),
    )
    rows = split_table.to_pylist()
    split_sizes = Counter(row["split"] for row in rows)
    assert Counter(row["split"] for row in rows if row["is_anchor"]) == {
        "validation": min(100, split_sizes["validation"])
    }
    assert Counter(row["split"] for row in rows if row["is_early_stop"]) == {
        "training": min(10_000, split_sizes["training"] // 5)
    }


def test_last_day_without_prices_is_not_held_out(spark):
    history_df = captures(
        spark,
        {"price": 1},
        {"captured_at": capture_time(1), "price": 2},
        {"captured_at": capture_time(2)},
    )
    assignments = values(
        sampling.assign_splits(history_df), "split", "is_anchor", "is_early_stop"
    )
    assert assignments == [("training", False, False), ("validation", True, False)]


def test_split_is_independent_of_row_order_partitioning_and_prices(spark, data_dir):
    history_df = tables.price_history(spark, data_dir)
    shuffled_df = history_df.repartition(5).withColumn("price", col("price") + 1)
    assignment_columns = ["row_id", "is_anchor", "is_early_stop"]
    assert_same_rows(
        *(
            sampling.assign_splits(df).select(assignment_columns)
            for df in (history_df, shuffled_df)
        )
    )


def test_sample_is_uniform_and_varies_with_seed(spark):
    df = spark.range(200_000).toDF("row_id")
    first_sample, second_sample = (
        values(df.filter(sampling.draw(df, 200_000, 10_000, "test", seed)), "row_id")
        for seed in (1, 2)
    )
    assert len(first_sample) == len(second_sample) == 10_000
    assert all(
        880 < count < 1120
        for count in Counter(row_id // 20_000 for row_id in first_sample).values()
    )
    assert 400 < len(set(first_sample) & set(second_sample)) < 600


@pytest.mark.parametrize("folder", ["small_dir", "data_dir", "odd_dir"])
def test_daily_sample_is_numbered_consecutively_and_matches_source_rows(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sample_table = preparation.sample_daily_anchors(spark, data_dir).toArrow()
    expected_numbers_sql = """
        SELECT capture_date, CAST(unnest(generate_series(1, least(100, n))) AS INTEGER) AS draw_no
        FROM (SELECT CAST(captured_at AS DATE) AS capture_date, count(price) AS n
              FROM price_history GROUP BY 1)"""
    assert_same_rows(
        sample_table.select(["capture_date", "draw_no"]),
        sql(data_dir, expected_numbers_sql),
    )
    matched_count_sql = """
        SELECT count(DISTINCT row_id) FROM drawn JOIN price_history USING (row_id, model_id, price)
        WHERE capture_date = CAST(captured_at AS DATE)"""
    assert (
        query_scalar(data_dir, matched_count_sql, drawn=sample_table)
        == sample_table.num_rows
    )


def test_daily_sample_is_independent_of_other_days(spark, data_dir):
    history_df = cleaning.add_capture_date(tables.price_history(spark, data_dir))
    is_holdout_day = col("capture_date") == sampling.last_holdout(history_df).day
    single_day_sample_df = sampling.sample_per_day(
        history_df.filter(is_holdout_day).repartition(3)
    )
    assert_same_rows(
        single_day_sample_df, sampling.sample_per_day(history_df).filter(is_holdout_day)
    )
