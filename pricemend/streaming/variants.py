"""Streaming jobs that maintain per-variant tables from the feed, handling late messages and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pricemend.operators.attributes import drop_timestamps, get_latest_with_timestamps
from pricemend.operators.incremental import PRECEDENCE, from_feed, from_history
from pricemend.operators.price_moves import price_changes
from pricemend.operators.skew import join_lookup
from pricemend.schema import ATTRIBUTE_COLUMNS
from pricemend.sources.published import COMPACTION_THRESHOLD, MergeOnReadTable, Table
from pricemend.sources.workspace import materialize
from pricemend.streaming.base import StreamJob, is_new_batch

_VARIANT_KEY = ["model_id"]
_TRACKED_COLUMNS = ("price", *ATTRIBUTE_COLUMNS)


class LatestAttributes(StreamJob):
    """Maintain the latest known raw price and attributes for each variant.

    Each batch upserts one row per variant it contains. Values are stored with their capture timestamps, so
    a late message only overwrites older values, and a duplicate message has no effect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_THRESHOLD
    ) -> None:
        super().__init__(spark, folder)
        self.variants = MergeOnReadTable(
            Table(spark, f"{folder}/variants"), _get_latest_values, fold_every
        )

    def seed(self, history_df: DataFrame) -> None:
        """Initialize the table from the history before the first run. Does nothing if the table exists."""
        if not self.variants.table.exists():
            self.variants.update(
                get_latest_with_timestamps(
                    from_history(history_df), _TRACKED_COLUMNS, PRECEDENCE
                )
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return from_feed(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.variants.update(
            get_latest_with_timestamps(batch_df, _TRACKED_COLUMNS, PRECEDENCE)
        )

    def result(self) -> DataFrame:
        return drop_timestamps(self.variants.read(), _TRACKED_COLUMNS)


def _get_latest_values(variants: DataFrame) -> DataFrame:
    return variants.groupBy(*_VARIANT_KEY).agg(
        *(F.max(name).alias(name) for name in ("last_captured_at", *_TRACKED_COLUMNS))
    )


class PriceChanges(StreamJob):
    """Maintain the price change history for each variant.

    A late message or correction can insert, update or delete changes anywhere in a variant's history, so
    all prices are retained in an append-only table. Variants with new prices are recomputed on read, and
    the results are persisted to ``changes`` every ``fold_every`` batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_THRESHOLD
    ) -> None:
        super().__init__(spark, folder)
        self.fold_every = fold_every
        self.prices = Table(spark, f"{folder}/prices", "period")
        self.changes = Table(spark, f"{folder}/changes")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("model_id", "captured_at", "message_id", "price")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        period = self.changes.note("open_period", 0)
        if is_new_batch(self.prices, batch_id):
            self.prices.append(
                batch_df.withColumn("period", lit(period)), batch_id=batch_id
            )
        if period == 0 or batch_id - self.changes.note("batch_id") >= self.fold_every:
            self.changes.replace(
                self.result(), open_period=period + 1, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        pending_df = self.prices.read([self.changes.note("open_period", 0)])
        updated_keys_df = materialize(pending_df.select(*_VARIANT_KEY).distinct())
        recomputed_df = price_changes(
            materialize(
                join_lookup(
                    self.prices.read(), updated_keys_df, _VARIANT_KEY, "left_semi"
                )
            )
        )
        return recomputed_df.unionByName(
            join_lookup(
                self.changes.read_or_empty(recomputed_df),
                updated_keys_df,
                _VARIANT_KEY,
                "left_anti",
            )
        )
