"""Incremental batch updates of the stored history and its statistics from the feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from pricemend.operators import incremental
from pricemend.operators.checks import expect_unique_key
from pricemend.schema import CAPTURE_KEY, ENTITY_KEYS
from pricemend.sources.published import (
    COMPACTION_THRESHOLD,
    MergeOnReadTable,
    NotPublishedError,
    Table,
)
from pricemend.sources.workspace import materialize, scratch_scope


class StoredHistory:
    """History table with one row per capture key, partitioned by day."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, root, "capture_date", rebalances=False)

    def create(self, history: DataFrame) -> None:
        """Create the table from ``history`` if it does not exist."""
        if not self.table.exists():
            versions = incremental.capture_versions(incremental.from_history(history))
            self.table.replace(incremental.winning_versions_by_day(versions))

    def merge(self, feed: DataFrame) -> None:
        """Upsert new, late and corrected captures, rewriting only the affected date partitions.

        The merge is idempotent, and the result does not depend on how the feed is batched or ordered.
        """
        updates = incremental.capture_versions(incremental.from_feed(feed))
        partitions = self.table.partitions_of(updates)
        merged = incremental.winning_versions_by_day(
            self.table.read(partitions).unionByName(updates)
        )
        self.table.replace_partitions(
            merged, partitions, lambda df: expect_unique_key(df, CAPTURE_KEY)
        )

    def read(self) -> DataFrame:
        """Read the stored captures, including ``origin_id`` and ``merge_action``."""
        return self.table.read().drop("capture_date")


class StoredStatistics:
    """Per-entity price statistics, updated incrementally from the feed without rescanning the history.

    Each batch writes its message IDs to its own directory. That directory counts as applied once it is
    recorded in the table metadata, which is committed atomically with the batch's updates.
    """

    def __init__(
        self, spark: SparkSession, root: str, fold_every: int = COMPACTION_THRESHOLD
    ) -> None:
        self.spark = spark
        self.root = root
        self.summaries = MergeOnReadTable(
            Table(spark, f"{root}/summaries"), incremental.merge_summaries, fold_every
        )

    def create(self, history: DataFrame) -> None:
        """Create the summary table from ``history`` if it does not exist."""
        if not self.summaries.table.exists():
            self.summaries.update(
                incremental.price_summaries(incremental.from_history(history)),
                applied={},
            )

    def catch_up(self, feed: DataFrame) -> None:
        """Apply the unprocessed messages in ``feed``, as one batch per ``sent_at`` date.

        A partially loaded day can be resubmitted in full, and an interrupted run resumes with the pending messages.
        """
        applied = self.summaries.table.note("applied")
        if applied is None:
            raise NotPublishedError(
                "the history must be summarized before the feed is taken in"
            )
        sent_on = to_date("sent_at").cast("string").alias("sent_on")
        messages = feed.select(
            sent_on, "message_id", "captured_at", *ENTITY_KEYS.values(), "price"
        ).distinct()
        # Duplicate messages share a sent date, so deduplication only reads the dates in the feed.
        applied_paths = [
            f"{self.root}/{path}"
            for day in _collect_sent_dates(feed.select(sent_on))
            for path in applied.get(day, [])
        ]
        if applied_paths:
            messages = messages.join(
                self.spark.read.parquet(*applied_paths), "message_id", "left_anti"
            )

        with scratch_scope(self.spark):
            messages, run_dir = materialize(messages), f"messages/{uuid.uuid4().hex}"
            message_ids = messages.select("sent_on", "message_id").hint(
                "rebalance", "sent_on"
            )
            message_ids.write.partitionBy("sent_on").parquet(f"{self.root}/{run_dir}")
            daily_summaries = materialize(
                incremental.price_summaries(incremental.from_feed(messages), "sent_on")
            )
            for day in _collect_sent_dates(messages):
                applied[day] = [*applied.get(day, []), f"{run_dir}/sent_on={day}"]
                self.summaries.update(
                    daily_summaries.filter(col("sent_on") == day).drop("sent_on"),
                    applied=applied,
                )

    def read(self) -> DataFrame:
        """Return the current statistics for every entity that has a price."""
        return incremental.summary_statistics(self.summaries.read())


def _collect_sent_dates(messages: DataFrame) -> list[str]:
    return sorted(day for (day,) in messages.select("sent_on").distinct().collect())
