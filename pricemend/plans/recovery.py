"""Revise imputed outage prices and evaluate their accuracy after the crawler recovers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from pricemend.functions.prices import round_price
from pricemend.functions.times import timestamp_ntz_literal
from pricemend.models.tier import Tier
from pricemend.operators import calibration, fill, incremental
from pricemend.operators.entity_stats import time_origin
from pricemend.operators.fitted_state import FittedState
from pricemend.operators.last_price import LastPrices
from pricemend.operators.metrics import summarize_errors
from pricemend.operators.price_moves import find_next_prices
from pricemend.operators.reshape import stack
from pricemend.plans.reconstruction import only_gaps_changed, score_outage
from pricemend.schema import TIERS
from pricemend.session import run_concurrently
from pricemend.sources.csv_output import write_report
from pricemend.sources.published import Table, new_version
from pricemend.sources.workspace import materialize

ESTIMATES = ("carried", *TIERS, "fallback")


class StoredReconstruction:
    """Outage prices imputed from the last known prices, and recomputed when the history is corrected.

    ``messages`` accumulates late-arriving messages. Each revision appends to ``changes`` before it overwrites
    ``prices``, and its changes become visible only after the overwrite succeeds.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: DataFrame, outage: DataFrame
    ) -> None:
        self.history = history
        self.outage = outage
        self.prices = Table(spark, f"{root}/prices", "capture_date")
        self.messages = Table(spark, f"{root}/messages")
        self.changes = Table(spark, f"{root}/changes", "revision")

    def create(self) -> None:
        """Write the initial reconstruction if none exists, preserving its prices in ``old_price``."""
        if not self.prices.exists():
            completed = (
                LastPrices.fit(self.history)
                .complete(self.outage)
                .withColumn("old_price", col("price"))
            )
            self.prices.replace(completed, only_gaps_changed(self.outage), revision=0)

    def revise(self, feed: DataFrame) -> None:
        """Apply the ``feed`` messages captured before the outage, and recompute the imputed prices.

        This is idempotent, and the resulting prices do not depend on how the feed is batched or ordered.
        """
        late_messages = feed.filter(
            col("captured_at") < timestamp_ntz_literal(time_origin(self.outage))
        )
        new_messages = late_messages.join(
            self.messages.read_or_empty(late_messages), "message_id", "left_anti"
        )
        new_messages = materialize(incremental.distinct_messages(new_messages))
        if not new_messages.isEmpty():
            self.messages.append(
                new_messages, revision=self.messages.note("revision", 0) + 1
            )
        revision = self.messages.note("revision", 0)
        published_revision = self.prices.note("revision")
        if revision == published_revision:
            return

        corrected = incremental.corrected_history(self.history, self.messages.read())
        corrected = materialize(
            corrected.select(
                "row_id", "captured_at", "item_id", "model_id", "cat_id", "price"
            )
        )
        previous_prices = self.prices.read().select(
            "row_id", "old_price", col("price").alias("previous_price")
        )
        revised = materialize(
            LastPrices.fit(corrected)
            .complete(self.outage)
            .join(previous_prices, "row_id")
        )
        price_changes = revised.filter(col("price") != col("previous_price")).select(
            lit(revision).alias("revision"),
            "row_id",
            "capture_date",
            "previous_price",
            "price",
        )
        self.changes.replace_partitions(
            price_changes, range(published_revision + 1, revision + 1)
        )
        self.prices.replace(
            revised.drop("previous_price"),
            only_gaps_changed(self.outage),
            revision=revision,
        )

    def read(self) -> DataFrame:
        """Read the imputed rows with their initial and current prices, base price and calibration factor."""
        base_price = col("raw_price").alias("base_price")
        gaps = self.prices.read().filter("was_filled")
        return gaps.select(
            "row_id",
            "capture_date",
            "old_price",
            base_price,
            "factor_level",
            "factor",
            "price",
        )

    def change_log(self) -> DataFrame:
        """Return one row per committed price change, with its ``revision``, ``previous_price`` and new ``price``."""
        return self.changes.read(range(self.prices.note("revision") + 1))


def reconcile(
    outage: DataFrame,
    feed: DataFrame,
    last_prices: LastPrices,
    state: FittedState,
    tiers: Mapping[str, Tier],
    report_dir: str,
) -> DataFrame:
    """Return each gap with all four price estimates and the next observed price for its variant.

    Publishes two reports to ``report_dir``: ``errors`` (metrics per day and estimate) and ``unverified``
    (daily counts of gaps with no later price). The feed never affects the estimates.
    """
    spark = outage.sparkSession
    scored = materialize(score_outage(outage, state, tiers))
    tier_prices, fallback_prices, forward_filled, next_prices = run_concurrently(
        spark,
        lambda: calibration.calibrate_tiers_wide(scored),
        lambda: fill.fill_gaps(calibration.calibrate(fill.choose_prediction(scored))),
        lambda: last_prices.complete(outage),
        lambda: find_next_prices(outage.filter(isnull("price")), feed),
    )
    gaps = materialize(
        next_prices.join(
            forward_filled.selectExpr("row_id", "price AS carried_price"), "row_id"
        )
        .join(fallback_prices.selectExpr("row_id", "price AS fallback_price"), "row_id")
        .join(tier_prices, "row_id")
        .withColumns(
            {f"{tier}_price": round_price(col(f"{tier}_price")) for tier in TIERS}
        )
        .select(
            "row_id",
            "capture_date",
            "later_at",
            "later_price",
            *(f"{name}_price" for name in ESTIMATES),
        )
    )

    labeled_gaps = gaps.withColumnRenamed("later_price", "price")
    estimates = stack(
        labeled_gaps,
        "estimate",
        "predicted",
        {name: f"{name}_price" for name in ESTIMATES},
    )
    unverified_counts = gaps.groupBy("capture_date").agg(
        count("*").alias("n_gaps"),
        count_if(isnull("later_price")).alias("n_without_later_price"),
    )
    with new_version(spark, report_dir) as draft:
        metrics = summarize_errors(estimates, ["capture_date", "estimate"], "predicted")
        write_report(
            metrics.orderBy("capture_date", "estimate"), f"{draft.folder}/errors"
        )
        write_report(
            unverified_counts.orderBy("capture_date"), f"{draft.folder}/unverified"
        )
    return gaps
