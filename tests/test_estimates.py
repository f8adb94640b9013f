"""Tests that approximate aggregates match exact results within their error bounds."""

import pytest

from pricemend.queries import estimates
from pricemend.queries.calibration import CALIBRATED_TIERS_SQL
from tests.helpers import sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_ranks_are_close(folder, actual, values_sql, join_keys):
    ranks_sql = f"""
        SELECT percentile / 100 AS q, n_values, count(value) AS n,
               count(*) FILTER (WHERE value < estimate - 1e-6) AS below,
               count(*) FILTER (WHERE value <= estimate + 1e-6) AS up_to
        FROM found JOIN ({values_sql}) USING ({join_keys}) GROUP BY {join_keys}, percentile, n_values"""
    rank_rows = sql(folder, ranks_sql, found=actual).to_pylist()
    assert len(rank_rows) == actual.num_rows
    for row in rank_rows:
        assert row["n_values"] == row["n"]
        assert row["below"] <= (row["q"] + 0.001) * row["n"] + 1
        assert row["up_to"] >= (row["q"] - 0.001) * row["n"] - 1


def test_cleaning_quantiles(spark, folder):
    actual = estimates.approx_cleaning_quantiles(spark, folder).toArrow()
    values_sql = """SELECT unnest(['price', 'shop_response_rate']) AS column_name,
                      unnest([price, shop_response_rate]) AS value FROM price_history"""
    assert actual.num_rows == 6
    assert_ranks_are_close(folder, actual, values_sql, "column_name")


def test_error_quantiles(spark, folder):
    actual = estimates.approx_error_quantiles(spark, folder).toArrow()
    actual = actual.rename_columns(
        {"n_rows": "n_values", "abs_error_estimate": "estimate"}
    )
    values_sql = f"""SELECT tier, unnest(['none', 'hierarchical']) AS correction,
                       abs(price - unnest([raw_price, calibrated_price])) AS value
                FROM {CALIBRATED_TIERS_SQL}"""
    assert actual.num_rows == 12
    assert_ranks_are_close(folder, actual, values_sql, "tier, correction")


def test_entity_medians(spark, folder):
    ranks_sql = """
        SELECT price_count, count(price) AS n, count(*) FILTER (WHERE price < median_estimate) AS below,
               count(*) FILTER (WHERE price > median_estimate) AS above
        FROM found FULL JOIN (
            FROM (SELECT unnest(['variant', 'item', 'shop', 'category']) AS entity_level,
                         unnest([model_id, item_id, shop_id, cat_id]) AS entity_id, price
                  FROM price_history)
            WHERE price IS NOT NULL AND entity_id IS NOT NULL
        ) USING (entity_level, entity_id)
        GROUP BY entity_level, entity_id, price_count"""
    actual = estimates.approx_entity_medians(spark, folder).toArrow()
    assert actual["median_estimate"].null_count == 0
    for row in sql(folder, ranks_sql, found=actual).to_pylist():
        assert row["price_count"] == row["n"]
        assert max(row["below"], row["above"]) <= 0.51 * row["n"]


def test_variant_counts(spark, folder):
    exact_counts_sql = """
        SELECT n_rows, variant_estimate, count(model_id) AS n, count(DISTINCT model_id) AS n_variants
        FROM found FULL JOIN (
            FROM (SELECT unnest(['shop', 'category', 'market']) AS entity_level,
                         unnest([shop_id, cat_id, 0]) AS entity_id, model_id FROM price_history)
            WHERE entity_id IS NOT NULL
        ) USING (entity_level, entity_id)
        GROUP BY entity_level, entity_id, n_rows, variant_estimate"""
    actual = estimates.approx_variant_counts(spark, folder).toArrow()
    for row in sql(folder, exact_counts_sql, found=actual).to_pylist():
        assert row["n_rows"] == row["n"]
        assert row["variant_estimate"] == pytest.approx(
            row["n_variants"], rel=0.05, abs=1
        )
