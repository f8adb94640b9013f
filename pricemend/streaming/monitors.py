"""Streaming monitors for feed health, price outliers and prediction errors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    make_dt_interval,
    to_date,
)

from pricemend.functions.times import (
    SECONDS_PER_HOUR,
    capture_date,
    epoch_seconds,
    hour_start,
)
from pricemend.operators.calibration import unpivot_tier_predictions
from pricemend.operators.incremental import distinct_messages
from pricemend.operators.metrics import mean_errors
from pricemend.operators.outliers import UsualPrices
from pricemend.operators.reshape import union_all
from pricemend.sources.published import COMPACTION_THRESHOLD, MergeOnReadTable, Table
from pricemend.sources.workspace import materialize
from pricemend.streaming.base import (
    StreamJob,
    append_new_messages,
    is_new_batch,
    filter_new_messages,
)

LATE_THRESHOLD = timedelta(hours=1)

_SHOP_HOUR_KEY = ("hour_start", "shop_id")
_COUNT_COLUMNS = ("n_deliveries", "n_messages", "n_missing_price", "n_late")


class CaptureHealthMonitor(StreamJob):
    """Track deliveries, missing prices, late messages and feed gaps per capture hour.

    Each micro-batch appends its new message IDs and its partial counts per hour and shop. Counts are
    aggregated on read, and the per-shop rows also give each hour's exact distinct shop count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_THRESHOLD
    ) -> None:
        super().__init__(spark, folder)
        self.messages = Table(spark, f"{folder}/messages", "sent_on")
        self.counts = MergeOnReadTable(
            Table(spark, f"{folder}/counts"), _aggregate_by_shop_hour, fold_every
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        deadline = col("captured_at") + make_dt_interval(
            secs=lit(LATE_THRESHOLD.total_seconds())
        )
        return stream.select(
            "message_id",
            "shop_id",
            isnull("price").alias("lacks_price"),
            (col("sent_at") > deadline).alias("is_late"),
            hour_start(col("captured_at")).alias("hour_start"),
            to_date("sent_at").alias("sent_on"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.counts.table, batch_id):
            return
        messages = materialize(
            batch.groupBy(*batch.columns).agg(count("*").alias("n_deliveries"))
        )
        log_entries = messages.select(
            "message_id", lit(batch_id).cast("bigint").alias("batch_id"), "sent_on"
        )
        # A previous attempt at this batch may have logged its message IDs without updating the counts.
        existing_entries = self.messages.read_or_empty(
            log_entries, self.messages.partitions_of(messages)
        )
        new_messages = materialize(
            filter_new_messages(
                messages, existing_entries.filter(col("batch_id") < batch_id)
            )
        )
        if is_new_batch(self.messages, batch_id):
            self.messages.append(
                log_entries.join(new_messages, "message_id", "left_semi"),
                batch_id=batch_id,
            )
        first_deliveries = new_messages.selectExpr(
            *_SHOP_HOUR_KEY,
            "1 AS n_messages",
            "int(lacks_price) AS n_missing_price",
            "int(is_late) AS n_late",
        )
        counts = union_all(
            [messages.select(*_SHOP_HOUR_KEY, "n_deliveries"), first_deliveries]
        )
        self.counts.update(
            _aggregate_by_shop_hour(counts.fillna(0, _COUNT_COLUMNS)), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        by_hour = self.counts.read().groupBy("hour_start")
        return _with_silent_hours(
            by_hour.agg(*_sum_count_columns(), count("shop_id").alias("n_shops"))
        )


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _aggregate_by_shop_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_SHOP_HOUR_KEY).agg(*_sum_count_columns())


def _with_silent_hours(hourly_counts: DataFrame) -> DataFrame:
    """Add the number of consecutive hours with no messages before each row.

    The unpartitioned window is safe: there are at most 8,784 rows per year, regardless of traffic.
    """
    epoch_hour = (epoch_seconds(col("hour_start")) / SECONDS_PER_HOUR).cast("bigint")
    gap_hours = epoch_hour - lag(epoch_hour).over(Window.orderBy("hour_start")) - 1
    return hourly_counts.withColumn("silent_hours_before", gap_hours)


class PriceAlerts(StreamJob):
    """Emit one alert per message whose price is an outlier relative to historical prices."""

    def __init__(self, spark: SparkSession, folder: str, baseline: UsualPrices) -> None:
        super().__init__(spark, folder)
        self.usual = baseline
        self.alerts = Table(spark, f"{folder}/alerts", "capture_date")

    def transform(self, stream: DataFrame) -> DataFrame:
        priced = stream.filter(isnotnull("price"))
        return priced.select(
            "message_id", "item_id", "model_id", "captured_at", "price", capture_date()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        outliers = self.usual.restricted_to(batch).alerts(batch)
        alerts = materialize(distinct_messages(outliers.drop("item_id")))
        append_new_messages(
            self.alerts, alerts, self.alerts.partitions_of(alerts), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("capture_date")


class ErrorMonitor(StreamJob):
    """Track running error metrics and bias for both tiers per day and category.

    The state is only a few sums per day, category and tier, so it is kept in Spark's state store.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.metrics = Table(spark, f"{folder}/metrics")

    def transform(self, stream: DataFrame) -> DataFrame:
        error = col("price") - col("raw_price")
        return (
            unpivot_tier_predictions(stream.dropna(subset=["price", "cat_id"]))
            .groupBy("capture_date", "cat_id", "tier")
            .agg(
                count("*").alias("n_rows"),
                avg(error).alias("bias"),
                *mean_errors(error),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.metrics.replace(batch)

    def result(self) -> DataFrame:
        return self.metrics.read()
