"""Tests for restarts, idempotent reruns and incremental runs of batch jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import dayofmonth, hour

from pricemend.__main__ import main
from pricemend.models.settings import PRESETS
from pricemend.models.tier import Tier
from pricemend.operators import metrics
from pricemend.plans import backtests, exports, score_log
from pricemend.plans.maintenance import StoredHistory, StoredStatistics
from pricemend.queries.maintenance import (
    MERGE_FEED_INTO_HISTORY_SQL,
    REFRESH_ENTITY_STATS_SQL,
)
from pricemend.sources import tables
from pricemend.sources.archives import restore_exports
from pricemend.sources.published import NotPublishedError, current_version
from tests.helpers import (
    TINY_PRESET,
    assert_same_rows,
    capture_time,
    captures,
    simulate_crash,
    messages,
    sql,
    values,
)


def test_exports_are_idempotent_and_comparison_is_single_ordered_csv(
    spark, odd_dir, tmp_path
):
    scores_df = tables.score_log(spark, odd_dir)
    first_df, second_df = (
        score_log.export_predictions(scores_df, f"{tmp_path}/tiers") for _ in range(2)
    )
    assert_same_rows(first_df, second_df)
    score_log.publish_comparison(scores_df, f"{tmp_path}/comparison")
    (csv_path,) = Path(current_version(spark, f"{tmp_path}/comparison").folder).glob(
        "*.csv"
    )
    header, *lines = csv_path.read_text("utf-8").splitlines()
    assert header == "Approach,MAE,RMSE,MAPE (%),Median AE"
    assert [line.split(",")[0] for line in lines] == [
        name for *_, name in metrics.APPROACHES
    ]


def test_history_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    feed_df = tables.capture_feed(spark, odd_dir)
    stored_history = StoredHistory(spark, str(tmp_path))
    for batch_df in (
        feed_df.filter("message_id >= 500"),
        feed_df.filter("message_id < 700"),
        feed_df,
    ):
        stored_history.create(tables.price_history(spark, odd_dir))
        stored_history.merge(batch_df)
    assert_same_rows(stored_history.read(), sql(odd_dir, MERGE_FEED_INTO_HISTORY_SQL))


def test_merge_does_not_rewrite_partitions_without_messages(spark, tmp_path):
    stored_history = StoredHistory(spark, str(tmp_path))
    stored_history.create(
        captures(spark, {"price": 1}, {"captured_at": capture_time(1), "price": 2})
    )
    untouched_files = stored_history.table.read([capture_time(0).date()]).inputFiles()
    stored_history.merge(messages(spark, {"captured_at": capture_time(1)}))
    assert (
        stored_history.table.read([capture_time(0).date()]).inputFiles()
        == untouched_files
    )
    assert values(stored_history.read(), "price", "merge_action") == [
        (1, "kept"),
        (None, "updated"),
    ]


def test_statistics_resume_after_partial_day_without_loss_or_double_counting(
    spark, odd_dir, tmp_path
):
    feed_df = tables.capture_feed(spark, odd_dir)
    until_noon_df = feed_df.filter(
        dayofmonth("sent_at") * 24 + hour("sent_at") < 9 * 24 + 12
    )
    assert (
        0
        < until_noon_df.filter("day(sent_at) = 9").count()
        < feed_df.filter("day(sent_at) = 9").count()
    )
    for available_df in (until_noon_df, feed_df, feed_df):
        stored_stats = StoredStatistics(spark, str(tmp_path), fold_every=3)
        stored_stats.create(tables.price_history(spark, odd_dir))
        stored_stats.catch_up(available_df)
    assert_same_rows(stored_stats.read(), sql(odd_dir, REFRESH_ENTITY_STATS_SQL))


def test_rolling_backtest_fits_only_new_days_without_lookahead(
    spark, odd_dir, tmp_path
):
    history_df = tables.price_history(spark, odd_dir)
    without_last_day_df = history_df.filter(dayofmonth("captured_at") < 8)
    backtests.rolling_backtest(
        without_last_day_df, f"{tmp_path}/resumed", TINY_PRESET, days=1
    )
    resumed_df = backtests.rolling_backtest(
        history_df, f"{tmp_path}/resumed", TINY_PRESET, days=2
    )
    assert len(list(tmp_path.glob("resumed/*/model/version=*"))) == 2
    assert_same_rows(
        resumed_df,
        backtests.rolling_backtest(
            history_df, f"{tmp_path}/fresh", TINY_PRESET, days=2
        ),
    )


def test_rolling_backtest_reruns_when_data_or_settings_change(
    spark, tmp_path, monkeypatch
):
    fit_calls = []
    monkeypatch.setattr(
        backtests, "_backtest_day", lambda *_: fit_calls.append(1) or spark.range(1)
    )

    def run_and_count_fits(first_price, preset):
        history_df = captures(
            spark, {"price": first_price}, {"captured_at": capture_time(1), "price": 9}
        )
        backtests.rolling_backtest(history_df, str(tmp_path), preset, days=1)
        return len(fit_calls)

    assert [
        run_and_count_fits(*case)
        for case in [
            (5, TINY_PRESET),
            (5, TINY_PRESET),
            (6, TINY_PRESET),
            (6, PRESETS["quick"]),
        ]
    ] == [1, 1, 2, 3]


def test_separate_train_and_predict_runs_match_combined_run(
    spark, odd_dir, tmp_path, monkeypatch
):
    history_path = restore_exports(
        tables.history_csv(spark, odd_dir), f"{tmp_path}/history"
    )
    outage_path = restore_exports(
        tables.outage_csv(spark, odd_dir), f"{tmp_path}/outage"
    )
    monkeypatch.setitem(PRESETS, "tiny", TINY_PRESET)

    def run_cli(name, *mode_args):
        path_args = [
            "--models",
            f"{tmp_path}/{name}/models",
            "--output",
            f"{tmp_path}/{name}",
        ]
        main(
            [
                "--history",
                history_path,
                "--outage",
                outage_path,
                "--preset",
                "tiny",
                *path_args,
                *mode_args,
            ]
        )

    run_cli("together")
    run_cli("apart", "--mode", "train")
    monkeypatch.setattr(Tier, "fit", simulate_crash)
    run_cli("apart", "--mode", "predict")
    combined_df, separate_df = (
        exports.read_completed(spark, f"{tmp_path}/{name}")
        for name in ("together", "apart")
    )
    assert_same_rows(separate_df, combined_df)
    assert combined_df.filter("price IS NULL").isEmpty()


def test_rejects_unknown_mode_and_predict_without_trained_tiers(spark, tmp_path):
    folders = [
        str(tmp_path / name) for name in ("history", "outage", "models", "output")
    ]
    with pytest.raises(ValueError, match="unknown mode 'guess'"):
        exports.run(spark, *folders, mode="guess")
    with pytest.raises(NotPublishedError, match="run mode train first"):
        exports.run(spark, *folders, mode="predict")
