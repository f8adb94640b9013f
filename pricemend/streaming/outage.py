"""Streaming jobs that impute missing prices during an ongoing outage."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, when

from pricemend.functions.prices import price_from_score
from pricemend.operators import calibration
from pricemend.operators.fill import fill_gaps
from pricemend.operators.last_price import LastPrices
from pricemend.plans.forecaster import Forecaster
from pricemend.schema import CAPTURE_KEY
from pricemend.sources.published import Table
from pricemend.sources.workspace import materialize
from pricemend.streaming.base import StreamJob, is_new_batch


class LiveReconstruction(StreamJob):
    """Provisionally fill gaps with the last known price, calibrated against the anchors received so far.

    Dates with new anchors are fully recomputed. For other dates, only the new gaps are filled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, last_prices: LastPrices
    ) -> None:
        super().__init__(spark, folder)
        self.last_prices = last_prices
        self.prices = Table(spark, f"{folder}/prices", "capture_date")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("row_id", *CAPTURE_KEY, "cat_id", "price")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.prices, batch_id):
            return
        incoming_df = materialize(
            self.last_prices.restricted_to(batch_df).predict(batch_df)
        )
        has_anchors_by_date = dict(
            incoming_df.groupBy("capture_date").agg(bool_or("is_anchor")).collect()
        )
        dates_to_reprice = [
            day for day, has_anchors in has_anchors_by_date.items() if has_anchors
        ]

        def union_with_existing(dates: Iterable[date]) -> DataFrame:
            """Union the incoming rows with those stored for ``dates``, resetting provisional prices to null."""
            existing_df = self.prices.read_or_empty(incoming_df, dates)
            observed_df = existing_df.withColumn(
                "price", when(col("is_anchor"), col("price"))
            )
            return incoming_df.unionByName(observed_df.select(incoming_df.columns))

        factors_df = calibration.fit_factors(
            calibration.filter_anchors(union_with_existing(has_anchors_by_date))
        )
        filled_df = fill_gaps(
            calibration.apply_factors(
                union_with_existing(dates_to_reprice), materialize(factors_df)
            )
        )
        self.prices.replace_partitions(filled_df, dates_to_reprice, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.prices.read()


class GapScoring(StreamJob):
    """Score each incoming gap with the saved product-tier model, without calibration."""

    def __init__(
        self, spark: SparkSession, folder: str, forecaster: Forecaster
    ) -> None:
        super().__init__(spark, folder)
        self.forecaster = forecaster
        self.scores = Table(spark, f"{folder}/scores")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(isnull("price")).select("row_id", *CAPTURE_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(self.scores, batch_id):
            score = col("product_score")
            scored_df = self.forecaster.restricted_to(batch_df).score(batch_df)
            predictions_df = scored_df.select(
                "row_id",
                "model_id",
                "captured_at",
                score.alias("log_score"),
                price_from_score(score).alias("predicted_price"),
            )
            self.scores.append(predictions_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()
