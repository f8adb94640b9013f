"""A model of the change from the last known price, trained under the same conditions as an outage.

The tiers train on statistics that include each row's own price, and must learn absolute price levels from
scratch. This model's features use only earlier days, and it learns only the change from the last price.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from pricemend.models.boosting import TrainingRows
from pricemend.models.settings import TierSettings
from pricemend.models.tier import Tier
from pricemend.operators import next_price
from pricemend.operators.last_price import LastPrices
from pricemend.operators.metrics import summarize_errors
from pricemend.operators.reshape import stack
from pricemend.operators.sampling import last_holdout
from pricemend.operators.skew import join_lookup
from pricemend.schema import CAPTURE_KEY
from pricemend.session import run_concurrently
from pricemend.sources.csv_output import publish_report
from pricemend.sources.published import current_version, new_version
from pricemend.sources.workspace import materialize, scratch_scope

# Early stopping uses squared error because the potential gain comes from rare, large price changes.
SETTINGS = TierSettings(
    tree_budget=30,
    max_depth=5,
    learning_rate=0.2,
    min_leaf_rows=10,
    patience=30,
    stopping_loss="squared",
)

_VARIANTS_PER_EARLY_STOP_VARIANT = 8


@dataclass(frozen=True)
class NextPriceModel:
    """Boosted trees that predict log(next price / last price), plus each variant's latest daily snapshot."""

    trees: Tier
    variants: DataFrame

    @classmethod
    def fit(
        cls, history: DataFrame, root: str, settings: TierSettings = SETTINGS
    ) -> NextPriceModel:
        """Train on all of ``history``, publish the trees and variant snapshots as one version, and load it."""
        spark = history.sparkSession
        # A variant's captures on the same day share features, so split by variant to avoid leakage.
        is_early_stop = (
            pmod(xxhash64("model_id"), lit(_VARIANTS_PER_EARLY_STOP_VARIANT)) == 0
        )
        with scratch_scope(spark), new_version(spark, root) as draft:
            snapshots = materialize(next_price.build_daily_variant_snapshots(history))
            features_df = next_price.training_rows(history, snapshots).withColumn(
                "is_early_stop", is_early_stop
            )
            train_rows = TrainingRows.assemble(
                features_df, next_price.FEATURES, "log_move", next_price.RATIO_FEATURES
            )
            latest_snapshots = snapshots.filter(isnull("next_seen_on")).drop(
                "next_seen_on"
            )
            run_concurrently(
                spark,
                lambda: Tier.fit(train_rows, settings, f"{draft.folder}/trees"),
                lambda: latest_snapshots.write.parquet(f"{draft.folder}/variants"),
            )
        return cls.load(spark, root)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> NextPriceModel:
        """Load the latest model published at ``root``."""
        version_dir = current_version(spark, root).folder
        return cls(
            Tier.load(spark, f"{version_dir}/trees"),
            spark.read.parquet(f"{version_dir}/variants"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``last_price`` and ``predicted_price`` from the capture key; null for a variant without a price."""
        features_df = next_price.add_features(
            join_lookup(df, self.variants, ["model_id"])
        )
        predicted_price = (col("last_price") * exp("log_move")).alias("predicted_price")
        return self.trees.score(features_df, "log_move").select(
            *df.columns, "last_price", predicted_price
        )

    def improve(self, last_prices: LastPrices, outage: DataFrame) -> DataFrame:
        """Return ``last_prices.predict(outage)``, using this model's prediction as ``raw_price`` for known variants."""
        baseline = last_prices.predict(outage)
        predictions = self.predict(baseline).withColumn(
            "raw_price", coalesce("predicted_price", "raw_price")
        )
        return predictions.select(baseline.columns)


def train_and_compare(
    history: DataFrame,
    model_dir: str,
    report_dir: str,
    settings: TierSettings = SETTINGS,
) -> DataFrame:
    """Hold out the last day with a positive price, train on earlier days, and predict it for known variants.

    Publishes error metrics for the model and the forward-fill baseline to ``report_dir``.
    """
    valid_df = history.filter(col("price") > 0)
    holdout = last_holdout(valid_df)
    model = NextPriceModel.fit(holdout.earlier_days(valid_df), model_dir, settings)
    predictions = model.predict(
        holdout.validation_rows(valid_df).select("row_id", *CAPTURE_KEY, "price")
    )
    eval_df = predictions.filter(isnotnull("last_price"))
    eval_df = materialize(
        eval_df.select("row_id", "model_id", "price", "last_price", "predicted_price")
    )
    methods = {
        "next_price": "predicted_price",
        "last_price": col("last_price").cast("double"),
    }
    publish_report(
        summarize_errors(
            stack(eval_df, "method", "estimate", methods), ["method"], "estimate"
        ),
        report_dir,
    )
    return eval_df
