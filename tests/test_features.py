"""Tests for entity statistics, attributes, brand encoding and features against hand-computed values."""

import math
from datetime import datetime

import pytest

from pricemend.operators import (
    attributes,
    brands,
    cleaning,
    daily,
    entity_stats,
    features,
)
from pricemend.operators.fitted_state import FittedState
from tests.helpers import capture_time, captures, values


def test_variant_statistics_and_momentum(spark):
    df = captures(
        spark,
        *(
            {"captured_at": capture_time(d), "price": p}
            for d, p in enumerate([99, 199, 399])
        ),
    )
    stats = entity_stats.variant_stats_with_momentum(df, capture_time(0)).first()
    assert (stats.model_price_median, stats.model_price_last) == (199, 399)
    assert stats.model_price_std == pytest.approx(152.752523)
    assert stats.model_price_cv == pytest.approx(0.657471)
    assert stats.model_price_momentum == pytest.approx(math.log(2))


def test_momentum_is_zero_for_two_points_single_timestamp_or_constant_price(spark):
    df = captures(
        spark,
        *(
            {"model_id": 1, "captured_at": capture_time(n), "price": 10 * n}
            for n in (1, 2)
        ),
        *({"model_id": 2, "price": 10 * n} for n in (1, 2, 3)),
        *(
            {"model_id": 3, "captured_at": capture_time(n), "price": 77}
            for n in (1, 2, 3)
        ),
    )
    assert values(entity_stats.variant_momentum(df), "model_price_momentum") == [
        0,
        0,
        0,
    ]


def test_last_price_breaks_ties_by_highest_row_id_and_ignores_nulls(spark):
    df = captures(
        spark, {"price": 120}, {"price": 100}, {"captured_at": capture_time(1)}
    )
    assert values(entity_stats.item_stats(df), "item_price_last") == [100]


def test_each_attribute_uses_its_latest_non_null_value(spark):
    df = captures(
        spark,
        {"review_rating": 4.5, "cmt_count": 10},
        {"captured_at": capture_time(1), "cmt_count": 0},
    )
    assert values(
        attributes.get_latest_attributes(df), "review_rating", "cmt_count"
    ) == [(4.5, 0)]


def test_cumulative_std_is_numerically_stable_for_large_prices(spark):
    df = captures(
        spark,
        *({"captured_at": capture_time(n), "price": 10**12 + n} for n in range(4)),
    )
    actual = values(daily.add_point_in_time_stats(df), "model_price_std")
    assert actual == pytest.approx([None, 0, math.sqrt(0.5), 1])


def test_infrequent_and_unseen_brands_are_encoded_as_rare(spark):
    history_df = captures(
        spark, *({"brand": brand} for brand in "Z" * 10 + "a" * 11 + "b" * 9)
    )
    df = captures(spark, *({"brand": brand} for brand in ["Z", "a", "b", "new"]))
    encoded_df = brands.encode(df, brands.fit_vocabulary(history_df))
    assert values(encoded_df, "brand_clean", "brand_freq", "brand_encoded") == [
        ("Z", 10 / 30, 0),
        ("a", 11 / 30, 1),
        ("rare", 9 / 30, 2),
        ("rare", 9 / 30, 2),
    ]


def test_rare_encoding_defaults_to_zero_when_vocabulary_has_no_rare_brands(spark):
    vocabulary_df = brands.fit_vocabulary(captures(spark, *[{"brand": "Z"}] * 10))
    encoded_df = brands.encode(captures(spark, {"brand": "new"}), vocabulary_df)
    assert values(encoded_df, "brand_clean", "brand_freq", "brand_encoded") == [
        ("rare", 0, 0)
    ]


def test_brand_codes_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history_df = session.range(3000).selectExpr("CAST(id AS STRING) AS brand")
    vocabulary_df = brands.fit_vocabulary(history_df, min_rows=1)
    assert len(vocabulary_df.inputFiles()) > 1
    assert values(vocabulary_df, "brand_encoded", order="brand_clean") == list(
        range(3000)
    )


def test_temporal_features_ignore_dst_transitions(spark):
    friday = datetime(2024, 3, 8, 14, 30)
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    df = captures(spark, {"captured_at": friday}, {"captured_at": dst_gap_time})
    features_df = features.add_temporal_features(df, entity_stats.time_origin(df))
    assert values(
        features_df, "day_of_week", "is_weekend", "hour", "days_since_start"
    ) == [
        (4, 0, 14, 0),
        (6, 1, 2, 1.5),
    ]


def test_discount_depth_is_clipped_and_never_null(spark):
    price_pairs = [(200, 150), (0, 150), (100, 150), (200, None), (None, 5), (200, -1)]
    df = captures(
        spark,
        *(
            {"price_before_discount": list_price, "price": price}
            for list_price, price in price_pairs
        ),
    )
    assert values(features.add_listing_features(df), "discount_depth") == [
        0.25,
        0,
        0,
        0,
        0,
        1,
    ]


def test_price_range_features(spark):
    ranges = [(100, 250), (0, 250), (None, 250), (100, None)]
    df = captures(
        spark,
        *({"item_price_min": low, "item_price_max": high} for low, high in ranges),
    )
    actual = values(
        features.add_listing_features(df), "item_price_range", "item_price_range_ratio"
    )
    assert actual == [(150, 2.5), (250, 1), (None, 1), (None, None)]


def test_unseen_variant_is_retained_with_item_statistics(spark):
    state = FittedState.fit(
        captures(spark, {"price": 80, "cat_id": 3, "is_verified": "t"})
    )
    gap = features.featurize_gaps(
        captures(spark, {"model_id": 2, "cat_id": 3}), state
    ).first()
    assert (gap.cat_id, gap.is_verified, gap.model_price_count, gap.cat_avg_price) == (
        None,
    ) * 4
    assert (gap.item_price_last, gap.shop_avg_price, gap.price_vs_shop_ratio) == (
        80,
        80,
        1,
    )
    assert (gap.brand, gap.has_promotion, gap.discount_depth) == ("unknown", 0, 0)


def test_feature_matrix_omits_features_of_missing_columns_and_preserves_order(spark):
    history_df = captures(spark, {"price": 80}).drop(
        "brand", "shop_follower_count", "item_price_max"
    )
    features_df = features.featurize_observed(
        cleaning.clean(history_df), FittedState.fit(history_df)
    )
    omitted_features = """brand_encoded brand_freq shop_follower_count log_shop_follower_count
        shop_engagement_score item_price_max item_price_range item_price_range_ratio""".split()
    assert len(features.FEATURES) == 57
    assert features.feature_matrix(features_df).columns == [
        name for name in features.FEATURES if name not in omitted_features
    ]
