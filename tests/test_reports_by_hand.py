"""Tests for report queries against hand-computed results, covering ties, nulls and thresholds."""

import math

import pytest
from pytest import approx

from pricemend.queries import (
    calibration,
    evaluation,
    price_moves,
    profiling,
    statistics,
)
from tests import odd_marketplace
from tests.helpers import START_TIME, capture_time, values

_ID_COLUMNS = {
    "price_history": "row_id",
    "outage_rows": "row_id",
    "capture_feed": "message_id",
    "score_log": "score_id",
}
_DEFAULTS = {
    "captured_at": START_TIME,
    "sent_at": START_TIME,
    "shop_id": 1,
    "item_id": 1,
    "model_id": 1,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables built with ``rows``.

    By default, IDs auto-increment, keys are 1, timestamps are ``START_TIME`` and other columns are null.
    """

    def run_query(query, **tables):
        tables_with_defaults = {
            name: [
                {_ID_COLUMNS[name]: row_id, **_DEFAULTS, **row}
                for row_id, row in enumerate(records, 1)
            ]
            for name, records in tables.items()
        }
        return query(spark, odd_marketplace.write(tmp_path, tables_with_defaults))

    return run_query


def rows(column_names, *records):
    """Build row dicts, mapping ``day`` to ``captured_at`` and ``predicted`` to both tiers' log scores."""
    row_dicts = [
        dict(
            zip(
                column_names.split(),
                record if isinstance(record, tuple) else [record],
                strict=True,
            )
        )
        for record in records
    ]
    for row in row_dicts:
        if "day" in row:
            row["captured_at"] = capture_time(row.pop("day"))
        if "predicted" in row:
            row["global_score"] = row["product_score"] = math.log1p(
                row.pop("predicted")
            )
    return row_dicts


def day(offset):
    return capture_time(offset).date()


def table(df, *sort_columns):
    return values(df, *df.columns, order=list(sort_columns) or None)


def test_date_profile_skips_days_without_rows(run):
    history = rows("day", 0, 0, 0.99, 3)
    assert table(run(profiling.history_date_profile, price_history=history)) == [
        (day(0), day(3), 2, 4)
    ]


def test_daily_coverage_includes_empty_days_and_counts_new_variants_once(run):
    history = rows(
        "day model_id price",
        (0, 1, None),
        (0.01, 1, 5),
        (0.5, 2, 5),
        (2, 1, 0),
        (2, 3, None),
    )
    assert table(run(profiling.daily_coverage, price_history=history)) == [
        (day(0), 3, 2, 2, 1, 2, 2),
        (day(1), 0, 0, 0, 0, 0, 0),
        (day(2), 2, 1, 2, 1, 1, 1),
    ]


def test_column_profile_distinguishes_empty_string_from_null_and_includes_empty_inputs(
    run,
):
    result_df = run(
        profiling.column_profile,
        price_history=rows("brand", "a", "A", "", "a", None),
        outage_rows=[{}],
    )
    assert result_df.count() == 78
    assert table(result_df.filter("column_name = 'brand'").drop("column_name")) == [
        ("anchors", 0, 0, 0, None),
        ("gaps", 1, 1, 0, 1.0),
        ("history", 5, 1, 3, 0.2),
    ]


def test_duplicate_keys_resolve_to_last_row_even_with_null_price(run):
    history = rows(
        "model_id price",
        (1, 9),
        (1, 7),
        (1, 7),
        (1, None),
        (2, None),
        (2, None),
        (3, 1),
    )
    result_df = run(profiling.repeated_capture_keys, price_history=history).drop(
        "captured_at", "shop_id", "item_id"
    )
    assert table(result_df) == [
        (1, 4, 2, 7, 9, 4, None),
        (2, 2, 0, None, None, 6, None),
    ]


def test_hierarchy_conflicts_report_latest_parent_and_ignore_null_categories(run):
    history = rows("day item_id cat_id", (1, 10, 5), (1, 11, None), (0, 10, 5))
    assert table(run(profiling.hierarchy_conflicts, price_history=history)) == [
        ("variant_item", 1, 2, 11, 3, 2)
    ]


def test_feature_drift_counts_duplicate_bin_edges_and_deduplicates_messages(run):
    history = rows("price", 10, 10, 10, 20, None)
    feed = rows("message_id price", (1, 15), (1, 15), (2, 21))
    result_df = run(
        profiling.feature_drift, price_history=history, capture_feed=feed
    ).filter("feature = 'price'")
    bins = table(result_df.drop("feature"))
    assert bins == [
        (-1, 1, 0, 0.2, 0),
        (0, 3, 0, 0.6, 0),
        (7, 1, 1, 0.2, 0.5),
        (9, 0, 1, 0, 0.5),
    ]


LISTINGS = rows(
    "shop_id model_id cat_id price",
    (1, 1, 7, -1),
    (1, 2, 7, 2),
    (1, 2, 8, 5),
    (2, 1, 9, None),
    (3, 4, None, 6),
)


def test_shop_stats_include_unpriced_variants_and_negative_prices(run):
    result_df = run(statistics.shop_price_stats, price_history=LISTINGS)
    assert table(result_df) == [(1, 2, approx(3), 2), (2, None, 0, 1), (3, 6, 0, 1)]


def test_category_stats_group_by_row_level_category(run):
    result_df = run(statistics.category_price_stats, price_history=LISTINGS)
    assert table(result_df) == [
        (7, 0.5, approx(math.sqrt(4.5))),
        (8, 5, 0),
        (9, None, 0),
    ]


def test_shop_category_stddev_is_numerically_stable_for_large_prices(run):
    large_price_rows = rows(
        "shop_id model_id cat_id price", *((4, n % 2, 7, 10**9 + n) for n in range(3))
    )
    result_df = run(
        statistics.shop_category_stats, price_history=LISTINGS + large_price_rows
    ).filter("shop_id > 1")
    assert table(result_df) == [(2, 9, None, 0, 0), (4, 7, 10**9 + 1, approx(1), 3)]


def test_volatility_requires_five_non_constant_prices_and_breaks_ties_by_lowest_id(run):
    prices = {
        1: [10] * 4 + [60],
        2: [1] * 4 + [6],
        3: [5] * 5,
        4: [1, 1, 1, 99],
        5: [0] * 4 + [5],
    }
    history = rows(
        "model_id price cat_id",
        *((model_id, price, 7) for model_id in prices for price in prices[model_id]),
    )
    ranked_df = run(statistics.most_volatile_variants, price_history=history)
    actual = values(ranked_df, "model_id", "model_price_cv", order="volatility_rank")
    assert actual == [
        (5, approx(math.sqrt(5))),
        (1, approx(math.sqrt(1.25))),
        (2, approx(math.sqrt(1.25))),
    ]


def test_clipping_removes_outlier_masked_by_larger_outlier(run):
    history = rows(
        "cat_id price",
        *[(7, 100)] * 12,
        (7, 200),
        (7, 10**9),
        (7, 0),
        (8, 5),
        (None, 5),
    )
    result_df = run(statistics.clipped_category_stats, price_history=history)
    assert table(result_df) == [
        (7, 14, 12, 2, 100, 100, 100, 0),
        (8, 1, 1, 0, 5, 5, 5, 0),
    ]


def test_calibration_summary_requires_two_anchors_per_category(run):
    score_rows = rows(
        "day model_id cat_id price predicted is_anchor",
        *[(0, 1, 7, 200, 100, True), (0, 2, 7, 50, 0, True), (0, 2, 8, 400, 100, True)],
        *[(0, 3, 8, None, 100, True), (1, 1, 7, 100, 100, None)],
    )
    result_df = (
        run(calibration.calibration_summary, score_log=score_rows)
        .filter("tier = 'global'")
        .drop("tier")
    )
    assert table(result_df) == [
        (day(0), 3, approx(2), 2, 1, 1, 1),
        (day(1), 0, None, 0, 0, 0, 0),
    ]


def test_anchor_budget_selects_earliest_anchors(run):
    anchors = [
        (0.9 - n / 10, price, 100, True)
        for n, price in enumerate([300] * 4 + [200] * 3)
    ]
    score_rows = rows("day price predicted is_anchor", *anchors, (0, 300, 100, None))
    result_df = run(calibration.anchor_budget_curve, score_log=score_rows)
    errors = [
        (budget, n, round(mae, 6))
        for budget, n, mae in values(result_df, "budget", "n_anchors", "mae")
    ]
    assert errors == [
        (0, 0, 200),
        (5, 5, 100),
        (10, 7, 0),
        (25, 7, 0),
        (50, 7, 0),
        (100, 7, 0),
    ]


def test_joint_factors_separate_global_category_and_shop_effects(run):
    effects = {
        "category": {1: 0.5, 2: 1, 3: 2},
        "global": {0: 3},
        "shop": {1: 0.25, 2: 1, 3: 4},
    }
    anchors = [
        (shop_id, cat_id, int(2400 * shop_factor * category_factor), 800, True)
        for shop_id, shop_factor in effects["shop"].items()
        for cat_id, category_factor in effects["category"].items()
    ]
    score_rows = rows(
        "shop_id cat_id price predicted is_anchor",
        *anchors,
        (1, None, 5, 800, True),
        (1, 1, 0, 800, True),
    )
    actual = values(
        run(calibration.joint_shop_category_factors, score_log=score_rows),
        "factor_level",
        "entity_id",
        "factor",
    )
    assert sorted(actual) == [
        (level, key, approx(effects[level][key]))
        for level in effects
        for key in effects[level]
    ]


def test_anchor_coverage_counts_each_gap_at_first_level_with_anchors(run):
    anchors = [(0, 1, 1, 1, 7, 10), (0, 1, 1, 1, 7, 0), (0, 1, 1, 1, 8, 10)]
    gaps = [
        (0, *key, 7, None)
        for key in [(1, 1, 1), (1, 1, 2), (1, 2, 3), (2, 3, 4), (2, 3, 5), (2, 3, 6)]
    ]
    outage = rows(
        "day shop_id item_id model_id cat_id price",
        *anchors,
        *gaps,
        (1, 2, 3, 4, None, None),
    )
    history = rows("model_id cat_id", (4, 7), (5, 8))
    result_df = run(
        calibration.outage_anchor_coverage, price_history=history, outage_rows=outage
    )
    assert table(result_df) == [
        (day(0), 3, 6, 1, 1, 1, 1, 2, 0, 4),
        (day(1), 0, 1, 0, 0, 0, 0, 0, 1, 0),
    ]


def test_anchor_collection_prioritizes_unanchored_shops_with_most_gaps(run):
    gaps = [
        (1, 1, 1),
        (1, 1, 1),
        (1, 1, 1),
        (3, 5, 9),
        (3, 6, 8),
        (2, 4, 7),
        (2, 4, 7),
        (4, 1, 1),
    ]
    outage = [*rows("shop_id item_id model_id", *gaps), {"price": 0}]
    result_df = run(calibration.plan_anchor_collection, outage_rows=outage)
    assert table(result_df.drop("capture_date")) == [
        (1, 2, 4, 7, 2, 2),
        (2, 3, 6, 8, 2, 1),
        (3, 4, 1, 1, 1, 1),
    ]


def test_error_by_calibration_level_excludes_anchors(run):
    score_rows = rows(
        "day model_id price predicted is_anchor",
        *[(0, 1, 200, 100, True), (0, 1, 210, 100, False), (0, 1, 230, 100, None)],
        *[(0, 2, 110, 100, False), (1, 1, 105, 100, False)],
    )
    result_df = run(evaluation.error_by_calibration_level, score_log=score_rows).filter(
        "tier = 'product'"
    )
    assert sorted(
        values(result_df, "factor_level", "n_rows", "raw_mae", "calibrated_median_ae")
    ) == [
        ("item", 1, approx(10), approx(90)),
        ("none", 1, approx(5), approx(5)),
        ("variant", 2, approx(120), approx(20)),
    ]


def test_history_depth_counts_only_strictly_earlier_prices(run):
    history = rows("day price", (0, None), *[(1, 5)] * 4, (2, 5))
    score_rows = rows("day price predicted", (1, 0, 10), (2, 40, 20), (2.01, 100, 130))
    result_df = run(
        evaluation.error_by_history_depth, price_history=history, score_log=score_rows
    ).filter("tier = 'global'")
    assert values(result_df, "depth", "mae", "mape_pct") == [
        ("known", approx(30), approx(30)),
        ("thin", approx(20), approx(50)),
        ("unseen", approx(10), None),
    ]


def test_last_price_is_carried_forward_only_from_earlier_days(run):
    history = rows(
        "day price", (0.9, 50), (0.9, 100), (1.1, 100), (1.2, 120), (3, None), (4, 0)
    )
    result_df = run(evaluation.last_price_error_by_age, price_history=history)
    assert table(result_df) == [
        (1, 2, 1, 10, approx(math.sqrt(200)), approx(100 / 12), 10),
        (3, 1, 0, 120, 120, None, 120),
    ]


def test_price_equal_to_threshold_is_not_an_anomaly(run):
    variant_records = [(1, price, 4) for price in (90, 90, 90, 90, 270, 271, 30, 29, 0)]
    history = rows(
        "model_id price promotion_id",
        *variant_records,
        *[(2, 1, None)] * 3,
        (2, 999, None),
    )
    actual = values(
        run(price_moves.price_anomalies, price_history=history),
        "price",
        "direction",
        "has_promotion",
    )
    assert actual == [(271, "high", 1), (29, "low", 1), (0, "low", 1)]


def test_returning_to_previous_price_starts_new_spell(run):
    history = rows("day price", (0, 5), (1, 9), (1, 5), (1, None), (2, 7), (9, 5))
    assert table(
        run(price_moves.price_spells, price_history=history).drop("model_id")
    ) == [
        (1, 5, None, capture_time(0), capture_time(1), capture_time(2), 2),
        (2, 7, 5, capture_time(2), capture_time(2), capture_time(9), 1),
        (3, 5, 7, capture_time(9), capture_time(9), None, 1),
    ]


def test_daily_panel_forward_fills_closing_price_until_next_priced_day(run):
    history = rows("day price", (0.5, 6), (0.1, 5), (1, None), (3, 0), (4, None))
    actual = table(
        run(price_moves.daily_price_panel, price_history=history).drop("model_id")
    )
    assert actual == [
        (day(0), 6, 2, 0),
        (day(1), 6, 0, 1),
        (day(2), 6, 0, 2),
        (day(3), 0, 1, 0),
    ]


def test_price_index_chains_only_days_with_two_matched_pairs(run):
    closing_prices = {1: [100, 200, 50, 50, 100], 2: [10, 10, 0, 10, 20]}
    captures = [
        (model_id, n, price, 7)
        for model_id in closing_prices
        for n, price in enumerate(closing_prices[model_id])
    ]
    history = rows("model_id day price cat_id", *captures)
    actual = table(
        run(price_moves.category_price_index, price_history=history).drop("cat_id")
    )
    assert actual == [(day(1), 2, 1.5, approx(150)), (day(4), 2, 2, approx(300))]


def test_promotion_baseline_is_last_strictly_earlier_regular_price(run):
    history = rows(
        "day model_id price price_before_discount promotion_id",
        *[
            (0, 1, 100, 0, None),
            (1, 1, 10, 0, 0),
            (1, 1, 120, 240, 3),
            (2, 2, 50, 40, 3),
        ],
    )
    actual = table(run(price_moves.promotion_price_effect, price_history=history))
    assert actual == [
        (1, 3, capture_time(1), capture_time(2), 2, 2, 0.25, 1, approx(-0.2))
    ]


def test_shop_outage_requires_two_consecutive_days_without_prices(run):
    priced_records = [(0, 1, 5), (2, 1, 5), (2, 1, 5), (2, 2, 5), (5, 1, 0)]
    history = rows(
        "day model_id price", *priced_records, (2, 3, None), (3, 1, None), (9, 1, None)
    )
    actual = table(run(price_moves.detect_shop_outages, price_history=history))
    assert actual == [(1, day(3), day(4), 2, 2, approx(2 * 5 / 3))]


def test_interpolation_prefers_feed_and_skips_non_positive_prices(run):
    result_df = run(
        price_moves.interpolate_after_recovery,
        price_history=rows("day model_id price", (0, 1, 100), (0.5, 1, 0), (1, 2, 70)),
        outage_rows=[
            *rows("day model_id", (1, 1), (1, 2), (1, 3), (1, 4)),
            *rows("day price", (4, 999)),
        ],
        capture_feed=rows("day model_id price", (4, 1, 200), (5, 3, 30)),
    )
    estimates = values(result_df, "method", "estimated_price")
    assert estimates == [
        ("interpolated", 125),
        ("before_only", 70),
        ("after_only", 30),
        ("unknown", None),
    ]
