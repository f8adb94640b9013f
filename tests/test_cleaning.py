"""Tests for data cleaning and outlier capping against hand-computed values."""

import math

import pytest

from pricemend.operators import cleaning
from pricemend.schema import MissingColumnsError
from tests.helpers import captures, values


def test_encode_flags_treats_only_exact_t_as_true(spark):
    df = captures(
        spark,
        *({"is_verified": text} for text in ["t", "f", "T", " t", "true", "", None])
    )
    assert values(cleaning.encode_flags(df), "is_verified") == [1, 0, 0, 0, 0, 0, 0]


def test_fill_brand_replaces_only_nulls(spark):
    df = captures(spark, {"brand": None}, {"brand": ""}, {"brand": "NA"})
    assert values(cleaning.fill_brand(df), "brand") == ["unknown", "", "NA"]


def test_null_response_rate_is_imputed_with_exact_median(spark):
    df = captures(
        spark, *({"shop_response_rate": rate} for rate in [10, 20, 30, 1000, None])
    )
    assert values(cleaning.clean(df), "shop_response_rate") == [10, 20, 30, 1000, 25]


def test_all_null_response_rate_stays_null(spark):
    assert values(cleaning.clean(captures(spark, {}, {})), "shop_response_rate") == [
        None,
        None,
    ]


def test_log_price_is_null_for_a_negative_price(spark):
    df = captures(spark, *({"price": price} for price in [0, 99, -1, None]))
    assert values(cleaning.clean(df), "log_price") == pytest.approx(
        [0, math.log(100), None, None]
    )


def test_caps_interpolate_and_preserve_nulls(spark):
    df = captures(spark, *({"price": price} for price in [10, 20, 30, 1000, None]))
    capped_df = cleaning.apply_caps(df, cleaning.fit_caps(df))
    assert values(capped_df, "price") == pytest.approx([10.3, 20, 30, 970.9, None])
    assert values(capped_df, "log_price")[0] == pytest.approx(math.log(11.3))


def test_capping_non_price_column_preserves_label(spark):
    df = cleaning.clean(captures(spark, {"price": 99, "cmt_count": 500}))
    capped_df = cleaning.apply_caps(df, cleaning.Caps(0.0, 10.0), "cmt_count")
    assert values(capped_df, "cmt_count", "log_price") == [
        (10.0, pytest.approx(math.log(100)))
    ]


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="item_id, cat_id"):
        cleaning.clean(captures(spark, {}).drop("cat_id", "item_id"))


def test_clean_skips_rules_for_missing_optional_columns(spark):
    required_only_df = captures(spark, {"price": 5}).select(
        "row_id", *cleaning.REQUIRED_COLUMNS
    )
    assert cleaning.clean(required_only_df).columns == [
        *required_only_df.columns,
        "capture_date",
        "log_price",
    ]


def test_zero_price_is_anchor_and_median_excludes_gap_rows(spark):
    outage_df = captures(
        spark,
        {"price": 0},
        {"price": 7, "shop_response_rate": 40},
        {"shop_response_rate": 100},
    )
    assert values(
        cleaning.extract_outage_anchors(outage_df), "price", "shop_response_rate"
    ) == [(0, 40), (7, 40)]
    assert values(cleaning.extract_outage_gaps(outage_df), "row_id") == [3]
    assert "shop_response_rate" not in cleaning.extract_outage_gaps(outage_df).columns
