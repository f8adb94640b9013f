"""Backtests that simulate real outage conditions.

Training uses only the days before the holdout day. For that day, models see only the capture keys
and the anchors. Errors are measured against uncapped prices and always exclude the anchors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from pricemend.functions.prices import price_from_score
from pricemend.functions.times import get_capture_date
from pricemend.models.settings import FULL, Preset
from pricemend.operators import calibration, fill
from pricemend.operators.checks import content_digest
from pricemend.operators.features import BASE_FEATURES
from pricemend.operators.last_price import LastPrices
from pricemend.operators.metrics import METRICS, unpivot_corrections, summarize_errors
from pricemend.operators.reshape import stack, union_all
from pricemend.operators.sampling import (
    ANCHORS_PER_DAY,
    Holdout,
    last_holdout,
    latest_holdouts,
)
from pricemend.plans.forecaster import (
    LEAK_FREE_FEATURES,
    Forecaster,
    prepare_without_leaks,
)
from pricemend.plans.next_price import NextPriceModel
from pricemend.plans.training import train_on_feature_sets
from pricemend.schema import TIERS
from pricemend.session import run_for_each, run_concurrently
from pricemend.sources.published import Table
from pricemend.sources.workspace import materialize, new_scratch_path

FEATURE_SETS = {
    "base": tuple(name for name in LEAK_FREE_FEATURES if name in BASE_FEATURES),
    "all": LEAK_FREE_FEATURES,
}


def backtest(
    history: DataFrame, model_dir: str, metrics_root: str, preset: Preset = FULL
) -> DataFrame:
    """Return both tiers' calibrated predictions for the last day, and publish metrics for non-anchor rows."""
    spark = history.sparkSession
    holdout = last_holdout(history)
    forecaster, is_anchor = run_concurrently(
        spark,
        lambda: Forecaster.fit(history, model_dir, preset, holdout=holdout),
        lambda: holdout.draw_anchors(history),
    )
    scored = forecaster.score_for_calibration(
        holdout.validation_rows(history), is_anchor
    )
    calibrated = materialize(calibration.calibrate_tiers_wide(scored))
    tier_price = coalesce(
        *(when(col("tier") == tier, col(f"{tier}_price")) for tier in TIERS)
    )
    by_tier = calibration.unpivot_tier_predictions(calibrated).withColumn(
        "calibrated_price", tier_price
    )
    Table(spark, metrics_root).replace(_summarize_holdout_errors(by_tier, "tier"))
    return calibrated.select(
        "row_id", "price", "is_anchor", *(f"{tier}_price" for tier in TIERS)
    )


def rolling_backtest(
    history: DataFrame, output_dir: str, preset: Preset = FULL, days: int = 3
) -> DataFrame:
    """Refit the product tier for each of the latest ``days`` and return its daily error metrics.

    Each day's metrics are published when its fit completes, with a digest of the settings and of the
    history up to that day. Reruns skip the days whose digest is unchanged.
    """
    spark = history.sparkSession
    holdouts = {
        str(holdout.day): holdout
        for holdout in latest_holdouts(history, days)
        if holdout.n_training
    }
    if not holdouts:
        raise ValueError("a backtest needs prices on at least two days")

    def load_or_compute_metrics(day: str) -> DataFrame:
        table = Table(spark, f"{output_dir}/{day}/metrics")
        input_digest = content_digest(
            history.filter(get_capture_date(history) <= holdouts[day].day),
            preset["product"],
        )
        if table.note("inputs") != input_digest:
            metrics = _backtest_day(
                history, holdouts[day], f"{output_dir}/{day}/model", preset
            )
            table.replace(metrics, inputs=input_digest)
        return table.read()

    return union_all(run_for_each(spark, holdouts, load_or_compute_metrics).values())


def run_feature_ablation(history: DataFrame, preset: Preset = FULL) -> DataFrame:
    """Evaluate the uncalibrated global tier on the last day, with and without entity features."""
    spark = history.sparkSession
    setup = prepare_without_leaks(history, last_holdout(history))
    validation_df = setup.holdout.validation_rows(history)
    models = train_on_feature_sets(
        setup, new_scratch_path(spark), preset["global"], FEATURE_SETS
    )

    def evaluate_feature_set(name: str) -> DataFrame:
        tiers = {"global": models[name]}
        scored = Forecaster(setup.state, tiers).score_for_calibration(
            validation_df, lit(False)
        )
        predictions = calibration.unpivot_tier_predictions(scored, ["global"])
        return summarize_errors(predictions, ["tier"], "raw_price").select(
            lit(name).alias("feature_set"),
            lit(len(tiers["global"].features)).alias("n_features"),
            "n_rows",
            *METRICS,
        )

    return union_all(run_for_each(spark, FEATURE_SETS, evaluate_feature_set).values())


def compare_methods(history: DataFrame, preset: Preset = FULL) -> DataFrame:
    """Compute error metrics for every imputation method, using the same holdout rows and anchors.

    The methods are ``last_price``, ``next_price``, each tier, and ``fallback`` (the cold-start rule).
    """
    spark = history.sparkSession
    holdout = last_holdout(history)
    train_df = holdout.earlier_days(history)
    forecaster, last_prices, next_price_model, is_anchor = run_concurrently(
        spark,
        lambda: Forecaster.fit(
            history, new_scratch_path(spark), preset, holdout=holdout
        ),
        lambda: LastPrices.fit(train_df),
        lambda: NextPriceModel.fit(train_df, new_scratch_path(spark)),
        lambda: holdout.draw_anchors(history),
    )
    scored = forecaster.score_for_calibration(
        holdout.validation_rows(history), is_anchor
    )
    fallback_df = fill.choose_prediction(fill.attach_history_depth(scored, train_df))
    last_price_df = last_prices.predict(scored).selectExpr(
        "row_id", "capture_date", "raw_price AS carried"
    )
    next_price_df = next_price_model.improve(last_prices, scored).selectExpr(
        "row_id", "raw_price AS moved"
    )
    df = (
        fallback_df.withColumnRenamed("raw_price", "chosen")
        .join(last_price_df, "row_id")
        .join(next_price_df, "row_id")
    )
    methods = {
        "last_price": "carried",
        "next_price": "moved",
        **{tier: price_from_score(col(f"{tier}_score")) for tier in TIERS},
        "fallback": "chosen",
    }
    predictions = materialize(stack(df, "method", "raw_price", methods))
    return _summarize_holdout_errors(
        calibration.calibrate(predictions, ("capture_date", "method")), "method"
    )


def _predict_and_calibrate(
    forecaster: Forecaster, df: DataFrame, is_anchor: Column
) -> DataFrame:
    scored = forecaster.score_for_calibration(df, is_anchor)
    predictions = calibration.unpivot_tier_predictions(scored, list(forecaster.tiers))
    return calibration.calibrate(predictions, calibration.PER_DAY_AND_TIER)


def _summarize_holdout_errors(calibrated: DataFrame, group_col: str) -> DataFrame:
    holdout_df = unpivot_corrections(calibration.filter_holdout_rows(calibrated))
    return summarize_errors(holdout_df, [group_col, "correction"], "predicted")


def _backtest_day(
    history: DataFrame, holdout: Holdout, model_dir: str, preset: Preset
) -> DataFrame:
    # Reserve at least two thirds of a low-volume day's rows for evaluation.
    n_anchors = min(ANCHORS_PER_DAY, holdout.n_validation // 3)
    forecaster = Forecaster.fit(history, model_dir, preset, ["product"], holdout)
    is_anchor = holdout.draw_anchors(history, n_anchors)
    calibrated = _predict_and_calibrate(
        forecaster, holdout.validation_rows(history), is_anchor
    )
    return _summarize_holdout_errors(calibrated, "tier").select(
        lit(holdout.day).alias("holdout_date"),
        "correction",
        lit(holdout.n_training).cast("bigint").alias("n_training"),
        lit(n_anchors).cast("bigint").alias("n_anchors"),
        "n_rows",
        *METRICS,
    )
