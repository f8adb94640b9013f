"""Tests for exact quantiles against NumPy, covering the small-group and large-group code paths."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, floor, lit, median

from pricemend.operators.quantiles import (
    aggregate_with_medians,
    group_values_at,
    table_median,
    table_quantiles,
)
from pricemend.sources.workspace import create_local_df
from tests.helpers import values

_RNG = random.Random(1)
EDGE_CASE_GROUPS = {
    "one value": [5.0],
    "all equal": [7.0] * 200,
    "two far clusters": [-1e15] * 100 + [1e15] * 100,
    "neighbouring doubles": [1e9 + step * math.ulp(1e9) for step in range(301)],
    "crowded around one": [1 + _RNG.random() * 1e-9 for _ in range(9000)]
    + [0.0, 1.001, 1e300],
    "tiny and signed": [_RNG.uniform(-1, 1) * 1e-300 for _ in range(200)] + [0.0, -0.0],
    "heavy tail": [math.exp(_RNG.uniform(0, 40)) for _ in range(500)],
}


def make_groups_df(spark):
    records = [
        (name, value)
        for name, group in EDGE_CASE_GROUPS.items()
        for value in [*group, None]
    ]
    records += [("only nulls", None)] * 60 + [
        (None, float(value)) for value in range(40)
    ]
    return create_local_df(spark, records, "name string, x double")


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_group_medians_are_exact(request, session):
    df = make_groups_df(request.getfixturevalue(session))
    result_rows = aggregate_with_medians(
        df, ["name"], {"middle": "x"}, count("x").alias("n")
    ).collect()
    expected = {name: np.median(group) for name, group in EDGE_CASE_GROUPS.items()}
    medians = {row.name: row.middle for row in result_rows}
    assert (medians.pop("only nulls"), medians.pop(None)) == (None, 19.5)
    assert medians == pytest.approx(expected, rel=1e-15, abs=0)
    assert sum(row.n for row in result_rows) == 40 + sum(
        map(len, EDGE_CASE_GROUPS.values())
    )


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_group_values_at_returns_exact_values_or_null_when_out_of_range(
    request, session
):
    df = make_groups_df(request.getfixturevalue(session)).filter("name IS NOT NULL")
    result_df = group_values_at(
        df, ["name"], "x", lambda n: [lit(-1), floor(n / 3), n - 1, n]
    )
    assert {row.name: row.picks for row in result_df.collect()} == {
        name: [None, sorted(group)[len(group) // 3], max(group), None]
        for name, group in EDGE_CASE_GROUPS.items()
    }


def test_median_search_terminates_with_infinities_and_nans(split_spark):
    group = [math.nan, math.inf, -math.inf, -math.inf] * 30 + [
        n / 1e6 for n in range(101)
    ]
    df = create_local_df(
        split_spark, [(1, value) for value in group], "key int, x double"
    )
    assert values(aggregate_with_medians(df, ["key"], {"middle": "x"}), "middle") == [
        50 / 1e6
    ]


def test_medians_with_too_many_large_groups_to_inline_in_plan(split_spark):
    df = split_spark.range(1200 * 30).select(floor(col("id") / 30).alias("key"), "id")
    medians_df = aggregate_with_medians(df, ["key"], {"middle": "id"})
    assert values(medians_df, "middle") == [30 * key + 14.5 for key in range(1200)]


@pytest.mark.parametrize("name", EDGE_CASE_GROUPS)
def test_table_quantiles_interpolate_linearly(spark, name):
    df = create_local_df(
        spark, [(value,) for value in EDGE_CASE_GROUPS[name]], "x double"
    )
    probabilities = (0, 0.01, 0.5, 0.99, 1)
    expected = list(np.quantile(EDGE_CASE_GROUPS[name], probabilities))
    assert table_quantiles(df, "x", *probabilities) == pytest.approx(
        expected, rel=1e-12, abs=0
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.one_of(st.none(), st.integers(-3, 3), st.integers(-(10**12), 10**12)))
)
def test_table_median_matches_numpy(spark, prices):
    non_null_prices = [price for price in prices if price is not None]
    df = create_local_df(spark, [(price,) for price in prices], "price bigint")
    assert table_median(df, "price") == (
        np.median(non_null_prices) if non_null_prices else None
    )


def test_quantile_at_integer_position_is_not_interpolated(spark):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    df = spark.range(101).select((col("id") * 1000).alias("price"))
    assert table_quantiles(df, "price", 0.07) == [7000.0]


def test_out_of_range_quantile_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        table_quantiles(spark.range(3), "id", 99)


def test_small_group_medians_match_spark_without_percentile_aggregate(spark, capsys):
    extreme_records = [
        ("edge", value) for value in (math.inf, math.inf, math.nan, 1.0)
    ] + [("least", 5e-324)]
    df = make_groups_df(spark).union(
        create_local_df(spark, extreme_records, "name string, x double")
    )
    result_df = aggregate_with_medians(df, ["name"], {"middle": "x"})
    assert values(result_df, "middle") == values(
        df.groupBy("name").agg(median("x").alias("middle")), "middle"
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "collect_list(" in plan and "percentile(" not in plan
