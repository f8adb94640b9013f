"""Tests for cold-start feature imputation and masking, using synthetic marketplace data."""

import pytest

from pricemend.models.cold_start import build_imputation_exprs, with_masked_copies
from pricemend.operators.features import BASE_FEATURES, FEATURES
from pricemend.sources.workspace import create_local_df
from tests.helpers import capture_time, captures, values

MEDIAN = 7.0
PEER_STATS = {
    "shop_avg_price": 400,
    "shop_price_std": 10,
    "cat_avg_price": 500,
    "cat_price_std": 10,
}


def approx_imputed_features(spark, known_values, columns, features=FEATURES):
    schema = ", ".join(f"{name} double" for name in FEATURES)
    df = create_local_df(spark, [[known_values.get(name) for name in FEATURES]], schema)
    expressions = build_imputation_exprs(dict.fromkeys(features, MEDIAN))
    return pytest.approx(tuple(df.selectExpr(*map(expressions.get, columns)).first()))


@pytest.mark.parametrize(
    ("known", "level"),
    [
        ({**PEER_STATS, "model_price_last": 50, "item_price_median": 100}, 50),
        (
            {
                **PEER_STATS,
                "item_price_median": 100,
                "item_price_min": 100,
                "item_price_max": 400,
            },
            100,
        ),
        ({**PEER_STATS, "item_price_min": 100, "item_price_max": 400}, 200),
        (
            {
                **PEER_STATS,
                "item_price_min": 0,
                "item_price_max": 0,
                "shop_cat_avg_price": 300,
                "shop_cat_price_std": 0,
            },
            300,
        ),
        (PEER_STATS, 400),
        ({**PEER_STATS, "shop_price_std": 9000}, 500),
        ({}, MEDIAN),
    ],
)
def test_price_level_is_imputed_from_most_specific_reliable_source(spark, known, level):
    assert approx_imputed_features(spark, known, ["model_price_last"]) == (level,)


def test_imputes_counts_with_zero_ratios_from_price_level_and_others_with_median(spark):
    known_values = {**PEER_STATS, "item_price_median": 100, "price_vs_shop_ratio": 1}
    columns = [
        "model_price_count",
        "item_price_max",
        "shop_cat_avg_price",
        "price_vs_shop_ratio",
        "shop_rating",
    ]
    assert approx_imputed_features(spark, known_values, columns) == (
        0,
        100,
        100,
        0.25,
        MEDIAN,
    )
    assert approx_imputed_features(
        spark, known_values, ["item_price_max"], BASE_FEATURES
    ) == (0,)


def test_copies_mask_variant_features_and_statistics_that_leak_them(spark):
    count_exprs = {
        "model_price_count": "if(id % 2 = 0, 1, 20)",
        "item_price_count": "20",
        "shop_cat_count": "30",
    }
    feature_exprs = [f"{count_exprs.get(name, 99)} AS {name}" for name in FEATURES]
    df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS key", "id % 5 = 0 AS is_early_stop", "id", *feature_exprs
    )
    augmented_df = with_masked_copies(df, FEATURES)
    masked_rows = augmented_df.filter("is_hidden").collect()
    assert 400 < len(masked_rows) == augmented_df.count() - 20_000 < 560
    assert not any(
        row.is_early_stop or row.model_price_mean or row.discount_depth or row.hour
        for row in masked_rows
    )
    assert {
        row.id % 2
        for row in masked_rows
        if row.item_price_mean or row.shop_cat_avg_price
    } == {0}
    assert (
        len(
            {
                (row.item_price_mean, row.shop_avg_price, row.item_price_min)
                for row in masked_rows
            }
        )
        == 6
    )
