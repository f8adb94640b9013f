"""Retrain the product tier on new captures and promote it only if it outperforms the serving model.

Each forecaster is stored permanently in its own directory. A small published pointer identifies the serving
one, so the tier and its state switch atomically, and an interrupted run leaves the serving model unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from pricemend.functions.prices import price_from_score
from pricemend.models.settings import FULL, Preset
from pricemend.operators.checks import content_digest
from pricemend.operators.incremental import merged_history
from pricemend.operators.metrics import absolute_error
from pricemend.operators.sampling import Holdout, last_holdout
from pricemend.plans.forecaster import Forecaster
from pricemend.schema import CAPTURE_KEY
from pricemend.session import run_concurrently
from pricemend.sources.published import (
    Table,
    current_version,
    find_version,
    new_version,
)
from pricemend.sources.workspace import materialize, scratch_scope

_TIER = ["product"]


class ServingModel:
    """The serving product tier under ``root``, with past candidates and their evaluation results."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start_with(self, forecaster_root: str) -> None:
        """Register a saved forecaster as the serving model if none is set."""
        if not find_version(self.spark, f"{self.root}/serving"):
            self._switch_to(forecaster_root)

    def location(self) -> str:
        """Return the path of the serving forecaster."""
        return current_version(self.spark, f"{self.root}/serving").notes["forecaster"]

    def load(self) -> Forecaster:
        """Load the serving tier and its fitted state."""
        return Forecaster.load(self.spark, self.location(), _TIER)

    def challenge(
        self,
        history: DataFrame,
        feed: DataFrame,
        preset: Preset = FULL,
        meanwhile: Callable[[], object] = lambda: None,
    ) -> DataFrame:
        """Train a candidate on history and feed, and compare it with the serving model on the held-out latest day.

        The candidate is promoted if its mean absolute error is strictly lower. Returns that day's priced
        captures with both predictions and ``promoted``; both errors are stored in the table metadata.
        Each combination of captures and settings is evaluated only once. ``meanwhile`` runs concurrently with
        training and completes before evaluation, so it can train and register the initial serving model.
        """
        with scratch_scope(self.spark):
            _, (merged, holdout, run_dir) = run_concurrently(
                self.spark, meanwhile, lambda: self._candidate(history, feed, preset)
            )
            eval_table = Table(self.spark, f"{run_dir}/contest")
            if not eval_table.exists():
                self._hold_contest(
                    eval_table, holdout.validation_rows(merged), f"{run_dir}/forecaster"
                )
        if (
            eval_table.note("promoted")
            and eval_table.note("serving") == self.location()
        ):
            self._switch_to(f"{run_dir}/forecaster")
        return eval_table.read()

    def _candidate(
        self, history: DataFrame, feed: DataFrame, preset: Preset
    ) -> tuple[DataFrame, Holdout, str]:
        """Train the candidate if it does not exist; return the merged captures, holdout and candidate directory."""
        merged = materialize(merged_history(history, feed))
        run_dir = f"{self.root}/candidates/{content_digest(merged, preset['product'])}"
        holdout = last_holdout(merged)
        if not find_version(self.spark, f"{run_dir}/forecaster"):
            Forecaster.fit(merged, f"{run_dir}/forecaster", preset, _TIER, holdout)
        return merged, holdout, run_dir

    def _hold_contest(
        self, eval_table: Table, validation_df: DataFrame, candidate_root: str
    ) -> None:
        serving_root = self.location()
        holdout_df = predictions = validation_df.select("row_id", *CAPTURE_KEY, "price")
        for name, root in {
            "serving": serving_root,
            "candidate": candidate_root,
        }.items():
            scored = Forecaster.load(self.spark, root, _TIER).score(holdout_df)
            price = price_from_score(col("product_score")).alias(f"{name}_price")
            predictions = predictions.join(scored.select("row_id", price), "row_id")
        predictions = materialize(predictions.drop("row_id"))
        mae_exprs = (
            avg(absolute_error(name)) for name in ("serving_price", "candidate_price")
        )
        serving_mae, candidate_mae = predictions.agg(*mae_exprs).first()
        promoted = candidate_mae < serving_mae
        eval_table.replace(
            predictions.withColumn("promoted", lit(promoted)),
            serving=serving_root,
            serving_mae=serving_mae,
            candidate_mae=candidate_mae,
            promoted=promoted,
        )

    def _switch_to(self, forecaster_root: str) -> None:
        with new_version(self.spark, f"{self.root}/serving") as draft:
            draft.notes["forecaster"] = forecaster_root
