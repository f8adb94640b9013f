"""Tests for next-price lookups, bigint overflow clamping and revisions to stored prices."""

import pytest
from pricemend.operators.price_moves import find_next_prices
from pricemend.plans import score_log
from pricemend.plans.recovery import StoredReconstruction
from pricemend.sources.csv_output import read_report
from pricemend.sources.published import Table, current_version
from tests.helpers import (
    capture_time,
    captures,
    simulate_crash,
    messages,
    scores,
    values,
)


def make_constant_price_history(price_by_variant, days):
    """Build one capture per variant per day, using the variant ID as its item and shop ID."""
    return [
        {
            "captured_at": capture_time(day),
            "shop_id": key,
            "item_id": key,
            "model_id": key,
            "price": price,
        }
        for key, price in price_by_variant.items()
        for day in days
    ]


def test_next_price_is_valid_positive_and_strictly_later(spark):
    feed = [(1, 1, 5), (2, 1, 6), (2, 1, 0), (3, 2, 7), (3, 1, 8)]
    feed = messages(
        spark,
        *(
            {"captured_at": capture_time(day), "shop_id": shop_id, "price": price}
            for day, shop_id, price in feed
        ),
    )
    gaps_df = captures(
        spark, {"captured_at": capture_time(1)}, {"captured_at": capture_time(3)}
    )
    assert values(find_next_prices(gaps_df, feed), "later_at", "later_price") == [
        (capture_time(3), 8),
        (None, None),
    ]


def test_prices_overflowing_bigint_are_clamped_and_counted(spark, tmp_path):
    scores_df = scores(
        spark,
        *({"model_id": n, "global_score": 1, "product_score": n} for n in (1, 50)),
    )
    assert values(score_log.fill_prices(scores_df, f"{tmp_path}/filled"), "price") == [
        2,
        9223372036854774784,
    ]
    audit_df = read_report(
        spark, current_version(spark, f"{tmp_path}/filled/audit").folder
    )
    assert values(audit_df, "n_at_limit") == ["1", "1"]
    score_log.export_predictions(scores_df, f"{tmp_path}/tiers")
    audit_df = read_report(
        spark, current_version(spark, f"{tmp_path}/tiers").folder + "/audit"
    )
    assert values(audit_df, "tier", "n_at_limit") == [("global", "0"), ("product", "1")]


def test_revisions_recover_from_crash_and_log_each_change_once(
    spark, tmp_path, monkeypatch
):
    history_df = captures(spark, *make_constant_price_history({1: 100, 2: 50}, [0]))
    reconstruction = StoredReconstruction(
        spark,
        str(tmp_path),
        history_df,
        captures(spark, *make_constant_price_history({1: None, 2: None}, [5])),
    )
    feed_df = messages(
        spark,
        *make_constant_price_history({1: 110, 2: 60}, [1]),
        *make_constant_price_history({1: 120}, [1]),
    )
    reconstruction.create()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", simulate_crash)
        reconstruction.revise(feed_df.filter("message_id = 3"))
    assert (
        values(reconstruction.read(), "price") == [100, 50]
        and reconstruction.change_log().isEmpty()
    )

    for batch_df in (feed_df.filter("message_id < 3"), feed_df):
        reconstruction.create()
        reconstruction.revise(batch_df)
    assert values(reconstruction.read(), "old_price", "price") == [(100, 120), (50, 60)]
    assert values(
        reconstruction.change_log(), "previous_price", "price", order="row_id"
    ) == [(100, 120), (50, 60)]
