"""Queries for training, inspecting and backtesting the two tiers.

Queries use the preset configured by the session's ``spark.pricemend.preset`` (default: ``standard``).
``train_until_converged`` always uses the full preset, which is the default for jobs in ``pricemend.plans``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricemend import __version__
from pricemend.functions.prices import price_from_score
from pricemend.models import inspection, reliance
from pricemend.models.settings import FULL, Preset, get_session_preset
from pricemend.models.tier import Tier
from pricemend.operators.fitted_state import FittedState
from pricemend.operators.sampling import last_holdout
from pricemend.plans import backtests, new_goods, next_price, training
from pricemend.plans.forecaster import Forecaster
from pricemend.plans.promotion import ServingModel
from pricemend.session import run_concurrently
from pricemend.sources import tables
from pricemend.sources.published import find_version
from pricemend.sources.workspace import materialize, new_shared_path, get_shared_folder


def get_model_dir(
    spark: SparkSession,
    data_dir: str,
    preset: Preset | None = None,
    history: str = "price_history",
) -> str:
    """Return the model directory, keyed by the ``history`` table fingerprint, preset and package version."""
    key = (
        tables.get_table_fingerprint(spark, data_dir, history),
        preset or get_session_preset(spark),
        __version__,
    )
    digest = hashlib.sha256(repr(key).encode()).hexdigest()[:16]
    return f"{get_shared_folder(spark)}/pricemend/models/{digest}"


def load_or_train_tiers(
    spark: SparkSession, data_dir: str, setup: training.TrainingSetup | None = None
) -> dict[str, Tier]:
    """Load both tiers for this history, training them first (with ``setup``, if given) if none are saved."""
    model_dir = get_model_dir(spark, data_dir)
    if not training.has_tiers(spark, model_dir):
        _run_training_job(spark, data_dir, setup)
    return training.load_tiers(spark, model_dir)


def get_state_and_tiers(
    spark: SparkSession, data_dir: str, setup: training.TrainingSetup | None = None
) -> tuple[FittedState, dict[str, Tier]]:
    """Return the uncapped full-history state and the tiers from ``load_or_train_tiers`` for scoring."""
    history = tables.price_history(spark, data_dir)
    return tuple(
        run_concurrently(
            spark,
            lambda: FittedState.fit(history),
            lambda: load_or_train_tiers(spark, data_dir, setup),
        )
    )


def load_or_train_forecaster(spark: SparkSession, data_dir: str) -> Forecaster:
    """Load the leak-free product tier and its state, fitting them first if no saved version exists."""
    forecaster_dir = _get_forecaster_dir(spark, data_dir)
    if not find_version(spark, forecaster_dir):
        history = tables.price_history(spark, data_dir)
        Forecaster.fit(
            history,
            forecaster_dir,
            get_session_preset(spark),
            ["product"],
            last_holdout(history),
        )
    return Forecaster.load(spark, forecaster_dir, ["product"])


def _get_forecaster_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{get_model_dir(spark, data_dir)}/leak_free"


def _run_training_job(
    spark: SparkSession, data_dir: str, setup: training.TrainingSetup | None = None
) -> DataFrame:
    history = tables.price_history(spark, data_dir)
    report_dir = new_shared_path(spark, "validation")
    return training.train_and_validate(
        history,
        get_model_dir(spark, data_dir),
        report_dir,
        get_session_preset(spark),
        setup,
    )


def _fit_both_tiers(spark: SparkSession, data_dir: str) -> dict[str, Tier]:
    setup = training.prepare_training(tables.price_history(spark, data_dir))
    return training.train(
        setup, get_model_dir(spark, data_dir), get_session_preset(spark)
    )


def _fit_and_score(spark: SparkSession, data_dir: str, tier_name: str) -> DataFrame:
    setup = training.prepare_training(tables.price_history(spark, data_dir))
    tier = training.train(
        setup, get_model_dir(spark, data_dir), get_session_preset(spark), [tier_name]
    )[tier_name]
    return tier.score(setup.validation_features(), "log_score").select(
        "row_id",
        col("price").alias("capped_price"),
        "log_score",
        price_from_score(col("log_score")).alias("predicted_price"),
    )


def train_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both tiers, then report error metrics on the held-out last day."""
    return _run_training_job(spark, data_dir)


def train_global_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the marketplace-wide tier, then score the held-out day."""
    return _fit_and_score(spark, data_dir, "global")


def train_product_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the larger product tier, then score the held-out day."""
    return _fit_and_score(spark, data_dir, "product")


def train_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both full-size tiers to convergence, resuming if interrupted, then score the held-out day."""
    history = tables.price_history(spark, data_dir)
    report_dir = new_shared_path(spark, "convergence")
    return training.train_until_converged(
        history, get_model_dir(spark, data_dir, FULL), report_dir, FULL
    )


def train_next_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on prior days only and compare it with the last-price baseline on the held-out day."""
    output_dirs = new_shared_path(spark, "next-price-model"), new_shared_path(
        spark, "next-price-errors"
    )
    return next_price.train_and_compare(
        tables.price_history(spark, data_dir), *output_dirs
    )


def evaluate_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both saved tiers on unseen variants, items and shops against actual prices from the feed."""
    feed = tables.capture_feed(spark, data_dir)
    report_dir = new_shared_path(spark, "cold-start-errors")
    history = tables.price_history(spark, data_dir)
    state, tiers = run_concurrently(
        spark,
        lambda: new_goods.fit_state(history),
        lambda: load_or_train_tiers(spark, data_dir),
    )
    return new_goods.evaluate_cold_start(feed, state, tiers, report_dir)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the product tier with the feed; promote it only if it beats the serving model on the latest day."""
    serving_model = ServingModel(spark, f"{get_model_dir(spark, data_dir)}/service")

    def init_serving_model() -> None:
        load_or_train_forecaster(spark, data_dir)
        serving_model.start_with(_get_forecaster_dir(spark, data_dir))

    history = tables.price_history(spark, data_dir)
    feed = tables.capture_feed(spark, data_dir)
    return serving_model.challenge(
        history, feed, get_session_preset(spark), meanwhile=init_serving_model
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both tiers, then return their early-stopping error per round and the selected round."""
    return inspection.learning_curves(spark, _fit_both_tiers(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both tiers, then rank their features by split count."""
    return inspection.feature_importance(spark, _fit_both_tiers(spark, data_dir)).drop(
        "gain_share"
    )


def feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank both saved tiers' features by held-out permutation importance, including split importance."""
    setup = training.prepare_training(tables.price_history(spark, data_dir))
    tiers, validation_df = run_concurrently(
        spark,
        lambda: load_or_train_tiers(spark, data_dir, setup),
        lambda: materialize(setup.validation_features()),
    )
    split_importance = inspection.feature_importance(spark, tiers).select(
        "tier", "feature", "importance", "importance_rank"
    )
    return reliance.permutation_importance(tiers, validation_df).join(
        split_importance, ["tier", "feature"]
    )


def backtest_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a simulated outage on the last day, using 100 of its prices as anchors."""
    history = tables.price_history(spark, data_dir)
    metrics_root = new_shared_path(spark, "backtest-metrics")
    return backtests.backtest(
        history,
        _get_forecaster_dir(spark, data_dir),
        metrics_root,
        get_session_preset(spark),
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the leak-free backtest on each of the last three days to check that accuracy is stable."""
    history = tables.price_history(spark, data_dir)
    return backtests.rolling_backtest(
        history, new_shared_path(spark, "rolling-backtest"), get_session_preset(spark)
    )


def entity_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the same tier trained with and without the 22 entity features."""
    return backtests.run_feature_ablation(
        tables.price_history(spark, data_dir), get_session_preset(spark)
    )


def compare_reconstruction_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare last price, the next-price model, both tiers and the cold-start rule in one leak-free backtest."""
    return backtests.compare_methods(
        tables.price_history(spark, data_dir), get_session_preset(spark)
    )
