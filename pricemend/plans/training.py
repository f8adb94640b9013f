"""Training job: hold out the last day, fit and save the tiers, and report holdout metrics.

The metrics are optimistic because of data leakage: the caps are fitted on data that includes the
holdout day, holdout rows keep their own attributes, ``discount_depth`` is computed from the true
price, and the anchors are scored too. Treat them as a sanity check of the fit, and use
``pricemend.plans.backtests`` to estimate accuracy during an outage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit

from pricemend.functions.prices import price_from_score
from pricemend.models.boosting import StoredMatrix, TrainingRows
from pricemend.models.inspection import feature_importance, learning_curves
from pricemend.models.settings import FULL, Preset, TierSettings
from pricemend.models.tier import Tier
from pricemend.operators import calibration, cleaning, metrics
from pricemend.operators.calibration import PER_DAY_AND_TIER
from pricemend.operators.features import FEATURES, feature_matrix, featurize_observed
from pricemend.operators.fitted_state import OBSERVED_TABLES, FittedState
from pricemend.operators.profiling import profile_dates
from pricemend.operators.reshape import union_all
from pricemend.operators.sampling import Holdout, last_holdout
from pricemend.plans.state import count_entities
from pricemend.schema import ENTITY_KEYS, TIERS, get_existing_columns
from pricemend.session import run_for_each, run_concurrently
from pricemend.sources.csv_output import write_comparison, write_report
from pricemend.sources.published import Table, find_version, new_version
from pricemend.sources.workspace import materialize_small, materialize, scratch_scope


@dataclass(frozen=True)
class TrainingSetup:
    """Cleaned and capped history, its holdout split, and the state fitted on the days before the holdout."""

    history: DataFrame
    holdout: Holdout
    state: FittedState
    is_early_stop: Column

    def training_matrix(self) -> DataFrame:
        """Return ``row_id``, ``log_price``, ``is_early_stop`` and the features of the training rows."""
        training_rows = self.holdout.training_rows(self.history)
        featurized = featurize_observed(training_rows, self.state, self.state.listings)
        flagged = featurized.withColumn("is_early_stop", self.is_early_stop)
        return feature_matrix(flagged, "row_id", "log_price", "is_early_stop")

    def validation_features(self) -> DataFrame:
        """Featurize the priced holdout rows, counting elapsed days from the holdout day."""
        holdout_rows = materialize(self.holdout.whole_day(self.history))
        return featurize_observed(
            self.holdout.validation_rows(holdout_rows),
            self.state.counting_from(holdout_rows),
        )


def prepare_training(history: DataFrame) -> TrainingSetup:
    """Clean and cap the full history, and fit statistics and brands on the training days only."""
    cleaning.require_history_columns(history)
    spark = history.sparkSession
    holdout, (caps, rate_median) = run_concurrently(
        spark,
        lambda: last_holdout(history),
        lambda: cleaning.fit_caps_and_rate_median(history),
    )
    cleaned = cleaning.apply_cleaning_rules(history, rate_median)
    state, is_early_stop = run_concurrently(
        spark,
        lambda: FittedState.fit(holdout.earlier_days(history), caps, OBSERVED_TABLES),
        lambda: holdout.draw_early_stop(history),
    )
    return TrainingSetup(
        cleaning.apply_caps(cleaned, caps), holdout, state, is_early_stop
    )


def train(
    setup: TrainingSetup,
    model_dir: str,
    preset: Preset = FULL,
    tier_names: Sequence[str] = TIERS,
    features: Sequence[str] = FEATURES,
) -> dict[str, Tier]:
    """Fit the named tiers concurrently on the available ``features``, saving each under ``model_dir``.

    An interrupted fit resumes from the checkpoint saved alongside its tier.
    """
    matrix = setup.training_matrix()
    spark = matrix.sparkSession
    with scratch_scope(spark):
        training_rows = TrainingRows.assemble(
            matrix, get_existing_columns(matrix, features)
        )
        return run_for_each(
            spark,
            tier_names,
            lambda name: Tier.fit(training_rows, preset[name], f"{model_dir}/{name}"),
        )


def train_on_feature_sets(
    setup: TrainingSetup,
    model_dir: str,
    settings: TierSettings,
    feature_sets: Mapping[str, Sequence[str]],
) -> dict[str, Tier]:
    """Fit one tier on the available features of each named set, computing the shared feature matrix once."""
    matrix = setup.training_matrix()
    spark = matrix.sparkSession
    available = {
        name: get_existing_columns(matrix, features)
        for name, features in feature_sets.items()
    }
    with scratch_scope(spark):
        stored_matrix = StoredMatrix.of(
            matrix, sorted(set().union(*available.values()))
        )
        return run_for_each(
            spark,
            available,
            lambda name: Tier.fit(
                stored_matrix.binned(available[name]), settings, f"{model_dir}/{name}"
            ),
        )


def has_tiers(spark: SparkSession, model_dir: str) -> bool:
    """Return whether both tiers have been saved under ``model_dir``."""
    return all(find_version(spark, f"{model_dir}/{name}") for name in TIERS)


def load_tiers(
    spark: SparkSession, model_dir: str, tier_names: Sequence[str] = TIERS
) -> dict[str, Tier]:
    """Load the latest saved version of each named tier from ``model_dir``."""
    return run_for_each(
        spark, tier_names, lambda name: Tier.load(spark, f"{model_dir}/{name}")
    )


def score_tiers(
    featurized: DataFrame, tiers: Mapping[str, Tier], *extra_columns: str
) -> DataFrame:
    """Return a ``<tier>_score`` column per tier, plus the columns needed for calibration and ``extra_columns``."""
    for name, tier in tiers.items():
        featurized = tier.score(featurized, f"{name}_score")
    score_columns = [f"{name}_score" for name in tiers]
    return featurized.select(
        "row_id",
        "captured_at",
        *ENTITY_KEYS.values(),
        "price",
        *extra_columns,
        *score_columns,
    )


def train_and_validate(
    history: DataFrame,
    model_dir: str,
    report_dir: str,
    preset: Preset = FULL,
    setup: TrainingSetup | None = None,
) -> DataFrame:
    """Fit and save both tiers, and return their holdout errors by tier and correction.

    Writes one CSV each to ``report_dir`` for the date range, entity counts, top features,
    calibration summary, comparison of approaches and errors per category. Callers that also
    need the result of ``prepare_training(history)`` can pass it as ``setup`` to avoid recomputing it.
    """
    spark = history.sparkSession
    setup = setup or prepare_training(history)
    tiers, holdout_features = _train_and_featurize_holdout(setup, model_dir, preset)
    is_anchor = setup.holdout.draw_anchors(holdout_features)
    scored = materialize(
        score_tiers(holdout_features, tiers).withColumn("is_anchor", is_anchor)
    )
    predictions = calibration.unpivot_tier_predictions(scored)
    factors = materialize(
        calibration.fit_factors(
            calibration.filter_anchors(predictions), PER_DAY_AND_TIER
        )
    )
    calibrated = materialize(
        calibration.apply_factors(predictions, factors, PER_DAY_AND_TIER)
    )

    report_builders = {
        "date_range": lambda: profile_dates(history),
        "entity_counts": lambda: count_entities(setup.state),
        "top_features": lambda: feature_importance(spark, tiers).filter("in_top_15"),
        "calibration_summary": lambda: calibration.summarize_factors(
            factors, predictions.select(*PER_DAY_AND_TIER).distinct()
        ),
        "category_errors": lambda: metrics.category_errors(
            calibrated.filter(col("tier") == "product")
        ),
    }
    with new_version(spark, report_dir) as staging:
        errors, _ = run_concurrently(
            spark,
            lambda: _validation_errors(calibrated),
            lambda: run_for_each(
                spark,
                report_builders,
                lambda name: write_report(
                    report_builders[name](), f"{staging.folder}/{name}"
                ),
            ),
        )
        write_comparison(
            metrics.build_comparison_table(errors),
            f"{staging.folder}/validation_comparison",
        )
    return errors


def train_until_converged(
    history: DataFrame, model_dir: str, report_dir: str, preset: Preset = FULL
) -> DataFrame:
    """Fit both tiers with early stopping, save them, and return their predicted prices for the holdout day.

    Writes two tables to ``report_dir``: ``curves`` has the early-stopping error of every boosting round, and
    ``errors`` compares each tier's holdout mean squared log error with that of its constant baseline.
    """
    spark = history.sparkSession
    tiers, holdout_features = _train_and_featurize_holdout(
        prepare_training(history), model_dir, preset
    )
    scored = materialize(
        union_all(
            tier.score(holdout_features, "score").select(
                lit(name).alias("tier"),
                "row_id",
                col("price").alias("capped_price"),
                price_from_score(col("score")).alias("predicted_price"),
                lit(tier.trees.getNumTrees).alias("best_round"),
                lit(len(tier.curve) or tier.trees.getNumTrees).alias("rounds_run"),
                ((col("log_price") - col("score")) ** 2).alias("of_tier"),
                ((col("log_price") - tier.mean_label) ** 2).alias("of_constant"),
            )
            for name, tier in tiers.items()
        )
    )
    errors = scored.groupBy("tier").agg(
        avg("of_tier").alias("squared_log_error"),
        avg("of_constant").alias("constant_squared_log_error"),
    )
    Table(spark, f"{report_dir}/curves").replace(learning_curves(spark, tiers))
    Table(spark, f"{report_dir}/errors").replace(errors)
    return scored.drop("of_tier", "of_constant")


def _train_and_featurize_holdout(
    setup: TrainingSetup, model_dir: str, preset: Preset
) -> tuple[dict[str, Tier], DataFrame]:
    return run_concurrently(
        setup.history.sparkSession,
        lambda: train(setup, model_dir, preset),
        lambda: materialize(setup.validation_features()),
    )


def _validation_errors(calibrated: DataFrame) -> DataFrame:
    bias_corrected = calibration.correct_bias(
        calibrated.filter(col("tier") == "global")
    ).withColumns({"correction": lit("bias"), "predicted": col("corrected_price")})
    predictions = metrics.unpivot_corrections(calibrated).unionByName(
        bias_corrected, allowMissingColumns=True
    )
    anchor_counts = calibrated.groupBy("tier").agg(
        count_if("is_anchor").alias("n_anchors")
    )
    errors = metrics.summarize_errors(
        predictions, ["tier", "correction"], "predicted"
    ).join(anchor_counts, "tier")
    return materialize_small(
        errors.select("tier", "correction", "n_rows", "n_anchors", *metrics.METRICS)
    )
