"""Tests for next-price features against hand-computed values, and for the model on synthetic prices."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import exp

from pricemend.operators import next_price
from pricemend.plans.next_price import SETTINGS, train_and_compare
from tests.helpers import capture_time, captures, values


def build_training_rows(history_df):
    return next_price.training_rows(
        history_df, next_price.build_daily_variant_snapshots(history_df)
    )


def test_features_use_only_prior_days(spark):
    prices = [
        (0, 100),
        (1, 100),
        (2, 95),
        (2.5, 10_000),
        (3, None),
        (3, 0),
        (5, 100),
        (5.5, 1),
    ]
    history_df = captures(
        spark,
        *({"captured_at": capture_time(day), "price": price} for day, price in prices),
    )
    training_df = build_training_rows(history_df.drop("item_price_min"))
    assert values(
        training_df, "row_id", "last_price", "age_days", "days_at_price", "n_days"
    ) == [
        (2, 100, 1, 0, 1),
        (3, 100, 1, 1, 2),
        (4, 100, 1, 1, 2),
        (7, 10_000, 3, 0, 3),
        (8, 10_000, 3, 0, 3),
    ]
    assert values(training_df, exp("log_move")) == pytest.approx(
        [1, 0.95, 1.1, 0.01, 0.01 / 1.1]
    )


def test_promotion_and_out_of_range_price_are_encoded_as_log_ratios(spark):
    on_sale = {
        "price": 50,
        "price_before_discount": 200,
        "item_price_min": 500,
        "item_price_max": 900,
    }
    history_df = captures(
        spark,
        {"price": 200},
        *({**on_sale, "captured_at": capture_time(day)} for day in (2, 3)),
    )
    actual = values(
        build_training_rows(history_df),
        "to_list_price",
        "to_page_range",
        "days_promoted",
    )
    assert actual == [(0, 0, 0), pytest.approx((math.log(4), math.log(10), 2))]


def test_model_corrects_price_typos_without_holdout_leakage(spark, tmp_path):
    def make_capture(variant, day):
        price = 100 * variant * (100 if day > 2 and (day + variant) % 10 == 0 else 1)
        return {
            "model_id": variant,
            "captured_at": capture_time(day),
            "price": 1 if day == 20 else price,
        }

    history_df = captures(
        spark,
        *(make_capture(variant, day) for variant in range(1, 61) for day in range(21)),
    )
    fast_settings = replace(SETTINGS, tree_budget=8, max_depth=2, learning_rate=0.7)
    result_df = train_and_compare(
        history_df, f"{tmp_path}/model", f"{tmp_path}/errors", fast_settings
    )
    assert values(result_df, "last_price")[:2] == [10_000, 200]
    assert values(result_df, "predicted_price") == pytest.approx(
        [100 * variant for variant in range(1, 61)], rel=0.11
    )
