"""Tests for price reconstruction during shop outages, using hand-computed results."""

import random
import statistics
from pathlib import Path

import pyarrow.parquet as pq

from pricemend.operators import broad_factors, calibration, past
from pricemend.plans.shop_outages import reconstruct_shop_outages
from pricemend.sources.workspace import get_shared_folder
from tests.helpers import assert_same_rows, capture_time, captures, values


def test_median_before_each_cutoff_is_exact(spark):
    rng = random.Random(0)
    prices = [
        (rng.randrange(1, 30), rng.choice([None, -1, 0, 5, 10**6, 10**6 + n]))
        for n in range(60)
    ]
    history_df = captures(
        spark,
        *({"captured_at": capture_time(day), "price": price} for day, price in prices),
    )
    prices_by_cutoff = {
        capture_time(end).date(): [
            price for day, price in prices if day < end and price is not None
        ]
        for end in range(31)
    }
    expected = [
        (cutoff, statistics.median(prior_prices))
        for cutoff, prior_prices in prices_by_cutoff.items()
        if prior_prices
    ]
    assert (
        values(
            past.compute_median_before_cutoffs(history_df, list(prices_by_cutoff)),
            "cutoff",
            "median_price",
        )
        == expected
    )


def test_outage_prices_track_other_shops_relative_to_pre_outage_prices(spark, tmp_path):
    def make_captures(shop_id, variant_id, *prices):
        ids = {"shop_id": shop_id, "item_id": variant_id, "model_id": variant_id}
        return [
            {**ids, "captured_at": capture_time(day), "price": price}
            for day, price in enumerate(prices)
            if price
        ]

    outage_shop_rows = [
        *make_captures(1, 10, 100, 0, 0, 0, 999),
        *make_captures(1, 11, 200),
        *make_captures(1, 12, 0, 0, 0, 0, 5),
    ]
    moved_variant_rows = make_captures(2, 11, 0, 0, 100)
    history_df = captures(
        spark, *outage_shop_rows, *moved_variant_rows, *make_captures(2, 20, 10, 12, 15)
    )
    reconstructed_df = reconstruct_shop_outages(history_df, str(tmp_path))
    assert values(
        reconstructed_df,
        "model_id",
        "factor_level",
        "price",
        order=["model_id", "capture_date"],
    ) == [
        (10, "global", 120),
        (10, "global", 100),
        (10, "none", 100),
        (11, "global", 240),
        (11, "variant", 100),
        (11, "none", 200),
    ]


def test_broad_factors_match_factors_fitted_on_exploded_predictions(spark):
    anchors_df = spark.range(900).selectExpr(
        "date_add(DATE'2024-03-01', int(id % 2)) AS capture_date",
        *(f"id AS {key}" for key in ("model_id", "item_id", "shop_id")),
        "CASE WHEN id < 21 THEN 10 + id DIV 4 WHEN id % 7 > 0 THEN id % 5 END AS cat_id",
        "1000 + pmod(hash(id), 200) AS price",
        "array(1100D, price + pmod(hash(id, 1), 3) - 1, id % 4 - 1, if(id % 3 = 0, NULL, 1e9)) AS raw_prices",
    )
    exploded_df = broad_factors.explode_predictions(anchors_df)
    expected_df = calibration.fit_factors(exploded_df, broad_factors.SCOPE).filter(
        "factor_level IN ('category', 'global')"
    )
    assert_same_rows(
        broad_factors.fit_broad_factors(exploded_df, anchors_df), expected_df
    )


def test_anchor_shared_by_multiple_outages_is_materialized_once(spark, tmp_path):
    def make_capture(shop_id, day, price):
        ids = {"shop_id": shop_id, "item_id": shop_id, "model_id": shop_id, "cat_id": 1}
        return {**ids, "captured_at": capture_time(day), "price": price}

    outage_shop_rows = [
        make_capture(shop_id, day, 100)
        for shop_id in range(10)
        for day in (shop_id, 12)
    ]
    history = (
        outage_shop_rows + [make_capture(99, day, 50 + day) for day in range(13)] * 20
    )
    existing_scratch_dirs = set(
        Path(get_shared_folder(spark)).glob("pricemend/scratch-*")
    )
    reconstructed_df = reconstruct_shop_outages(
        captures(spark, *history), str(tmp_path)
    )
    expected = [
        round(100 * (50 + day) / (50 + shop_id))
        for shop_id in range(10)
        for day in range(shop_id + 1, 12)
    ]
    assert (
        values(reconstructed_df, "price", order=["shop_id", "capture_date"]) == expected
    )
    for scratch_dir in (
        set(Path(get_shared_folder(spark)).glob("pricemend/scratch-*"))
        - existing_scratch_dirs
    ):
        assert sum(
            pq.read_metadata(file).num_rows for file in scratch_dir.glob("*.parquet")
        ) <= len(history)
