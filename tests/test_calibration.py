"""Tests for calibration, price imputation and error metrics against hand-computed values."""

import math
import random

import pytest
from pyspark.sql.functions import col

from pricemend.functions.prices import round_price
from pricemend.operators import anchors, calibration, fill, metrics
from pricemend.operators.last_price import LastPrices
from pricemend.sources.workspace import create_local_df
from tests.helpers import capture_time, captures, scores, values

ID_COLUMNS = ("model_id", "item_id", "shop_id", "cat_id")
ANCHORS = [
    {
        **dict(zip(ID_COLUMNS, ids)),
        "price": price,
        "is_anchor": True,
        "product_score": math.log1p(100),
    }
    for *ids, price in [
        (1, 10, 100, 7, 110),
        (1, 10, 100, 7, 130),
        (2, 10, 100, 7, 140),
        (3, 11, 100, 8, 150),
        (4, 12, 101, 7, 200),
    ]
]


def make_gap_row(*ids, **overrides):
    return {
        **dict(zip(ID_COLUMNS, ids)),
        "product_score": math.log1p(1000),
        **overrides,
    }


def predictions(spark, *records):
    return calibration.unpivot_tier_predictions(scores(spark, *records), ["product"])


def test_calibration_uses_most_specific_same_day_factor(spark):
    predictions_df = predictions(
        spark,
        *ANCHORS,
        make_gap_row(1, 10, 100, 7),
        make_gap_row(9, 10, 100, 7),
        make_gap_row(19, 19, 101, 7),
        make_gap_row(29, 29, 199, 7),
        make_gap_row(39, 39, 199, 8),
        make_gap_row(49, 49, 199, None),
        make_gap_row(1, 10, 100, 7, captured_at=capture_time(1)),
    )
    gaps_df = calibration.calibrate(predictions_df).filter("price IS NULL")
    levels, prices = zip(*values(gaps_df, "factor_level", "calibrated_price"))
    assert levels == ("variant", "item", "shop", "category", "global", "global", "none")
    assert prices == pytest.approx([1200, 1300, 2000, 1350, 1400, 1400, 1000])


def test_anchor_with_zero_prediction_has_neutral_factor(spark):
    predictions_df = predictions(
        spark,
        {"price": 500, "is_anchor": True, "product_score": -3.0},
        make_gap_row(1, 1, 1),
    )
    assert values(
        calibration.calibrate(predictions_df), "calibrated_price"
    ) == pytest.approx([0, 1000])


def test_bias_equals_mean_anchor_error(spark):
    corrected_df = calibration.correct_bias(
        predictions(spark, make_gap_row(9, 9, 9), *ANCHORS)
    )
    assert values(corrected_df, "bias", "corrected_price")[0] == pytest.approx(
        (46, 1046)
    )


def test_leave_one_out_falls_back_to_next_level(spark):
    result_df = anchors.calibrate_leave_one_out(
        predictions(spark, *ANCHORS, {**ANCHORS[0], "captured_at": capture_time(1)})
    )
    levels, counts, prices = zip(
        *values(result_df, "factor_level", "n_others", "held_out_price")
    )
    assert levels == ("variant", "variant", "item", "shop", "category", "none")
    assert counts == (1, 1, 2, 3, 3, 0)
    assert prices == pytest.approx([130, 110, 120, 130, 130, 100])


def test_price_intervals_have_about_80_percent_coverage(spark):
    rng = random.Random(5)
    true_prices = {
        n: round(1000 * rng.lognormvariate(0.1, 0.05)) for n in range(1, 2001)
    }
    history_df = captures(spark, *({"model_id": n, "price": 1000} for n in true_prices))
    outage_df = captures(
        spark,
        *(
            {"model_id": n, "price": true_prices[n] if n <= 500 else None}
            for n in true_prices
        ),
    )
    intervals = anchors.compute_price_intervals(
        LastPrices.fit(history_df).predict(outage_df)
    ).collect()
    is_covered = [
        row.lower_price <= true_prices[row.row_id] <= row.upper_price
        for row in intervals
    ]
    assert len(is_covered) == 1500
    assert sum(is_covered) / len(is_covered) == pytest.approx(0.8, abs=0.05)


def test_suspect_anchor_affects_gaps_unless_valid_anchors_are_majority(spark):
    variant_1 = {"model_id": 1}
    variant_2 = {"model_id": 2}
    history_df = captures(
        spark, *[{**variant_1, "price": 100}, {**variant_2, "price": 100}] * 5
    )
    anchor_rows = [
        {**variant_1, "price": 10_000},
        {**variant_2, "price": 1},
        {**variant_2, "price": 99},
        {**variant_2, "price": 101},
    ]
    suspects_df = anchors.find_suspect_anchors(
        captures(spark, *anchor_rows, variant_1, variant_1, variant_2), history_df
    )
    assert values(suspects_df, "row_id", "direction", "n_gaps_swayed") == [
        (1, "high", 2),
        (2, "low", 0),
    ]


def test_cold_start_thresholds(spark):
    history_df = captures(
        spark,
        *[{"model_id": 1, "item_id": 1, "price": 10}] * 5,
        *[{"model_id": 2, "item_id": 1, "price": 20}] * 4,
        *[{"model_id": 3, "item_id": 3, "price": 30}] * 4,
        {"model_id": 3, "item_id": 3},
    )
    scores_df = scores(
        spark,
        make_gap_row(1, 1),
        make_gap_row(2, 1),
        make_gap_row(3, 3),
        make_gap_row(4, 4, global_score=math.log1p(7)),
    )
    result_df = fill.choose_prediction(fill.attach_history_depth(scores_df, history_df))
    assert values(result_df, "source") == ["product", "item_last", "global", "global"]
    assert values(result_df, "raw_price") == pytest.approx([1000, 20, None, 7])


def test_fill_prefers_key_match_then_variant_median_then_overall_median(spark):
    prediction_rows = [
        (1, 0, 100),
        (1, 0, 140),
        (1, 1, 130),
        (2, 0, 500),
        (2, 1, 600),
        (2, 2, 700),
    ]
    predictions_df = captures(
        spark,
        *(
            {"model_id": m, "captured_at": capture_time(d), "price": p}
            for m, d, p in prediction_rows
        ),
    ).withColumn("predicted", col("price").cast("double"))
    df = captures(
        spark, {}, {"captured_at": capture_time(5)}, {"model_id": 3}, {"price": 0}
    )
    assert values(fill.fill_by_key(df, predictions_df), "price", "source") == [
        (140, "key"),
        (130, "variant_median"),
        (320, "overall_median"),
        (0, "given"),
    ]


def test_round_price_rounds_half_to_even_and_clamps_overflow(spark):
    df = create_local_df(
        spark, enumerate([2.5, 3.5, None, math.exp(50)]), "n int, x double"
    )
    assert values(df, round_price(col("x"))) == [2, 4, None, 2**63 - 1024]


def test_percentage_error_excludes_zero_prices(spark):
    rows = [("a", 100, 110), ("a", 200, 170), ("a", 0, 5), ("a", 400, 400), ("b", 0, 5)]
    df = create_local_df(spark, rows, "name string, price bigint, guess double")
    mixed_metrics, zero_price_metrics = values(
        metrics.summarize_errors(df, ["name"], "guess"), *metrics.METRICS
    )
    assert mixed_metrics == pytest.approx((11.25, 16.007811, 8.333333, 7.5))
    assert zero_price_metrics == (5, 5, None, 5)
