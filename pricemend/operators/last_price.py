"""Baseline predictor that forward-fills the last known price without a trained model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from pricemend.functions.aggregates import latest_non_null
from pricemend.operators.calibration import calibrate
from pricemend.operators.cleaning import add_capture_date
from pricemend.operators.fill import fill_gaps
from pricemend.operators.quantiles import table_median
from pricemend.operators.skew import join_lookup, filter_by_keys
from pricemend.schema import CAPTURE_KEY
from pricemend.session import run_concurrently
from pricemend.sources.workspace import materialize


@dataclass(frozen=True)
class LastPrices:
    """The latest price per variant and per item, with the global median price as a fallback."""

    variants: DataFrame
    items: DataFrame
    median: float | None

    @classmethod
    def fit(cls, history: DataFrame) -> LastPrices:
        """Compute the latest prices and each variant's latest category from the raw history."""
        variants = history.groupBy("model_id").agg(
            latest_non_null("price").alias("_variant_price"),
            latest_non_null("cat_id").alias("_variant_cat_id"),
        )
        items = history.groupBy("item_id").agg(
            latest_non_null("price").alias("_item_price")
        )
        fitted = run_concurrently(
            history.sparkSession,
            lambda: materialize(variants),
            lambda: materialize(items),
            lambda: table_median(history, "price"),
        )
        return cls(*fitted)

    def restricted_to(self, batch: DataFrame) -> LastPrices:
        """Filter the lookup tables to the keys present in a small ``batch``."""
        variants = filter_by_keys(self.variants, batch, ["model_id"])
        return LastPrices(
            variants, filter_by_keys(self.items, batch, ["item_id"]), self.median
        )

    def predict(self, outage: DataFrame) -> DataFrame:
        """Return each row's ids and price with ``raw_price`` and ``is_anchor``, ready for calibration.

        The prediction is the variant's last price, falling back to the item's and then to the median.
        A gap's ``cat_id`` is replaced with its variant's last known category.
        """
        is_anchor = isnotnull("price")
        median = lit(self.median).cast("double")
        captures = outage.select("row_id", *CAPTURE_KEY, "cat_id", "price")
        joined = join_lookup(
            join_lookup(captures, self.variants, ["model_id"]), self.items, ["item_id"]
        )
        predicted = joined.withColumns(
            {
                "is_anchor": is_anchor,
                "cat_id": when(is_anchor, col("cat_id")).otherwise(
                    col("_variant_cat_id")
                ),
                "raw_price": coalesce("_variant_price", "_item_price", median),
            }
        )
        return add_capture_date(predicted).drop(
            "_variant_price", "_variant_cat_id", "_item_price"
        )

    def complete(self, outage: DataFrame) -> DataFrame:
        """Fill every gap with its prediction, calibrated against the same day's anchors."""
        return fill_gaps(calibrate(materialize(self.predict(outage))))
