"""Exactly-once ingestion of export files and feed messages into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from pricemend.operators.cleaning import add_capture_date, apply_cleaning_rules
from pricemend.operators.incremental import distinct_messages
from pricemend.session import run_for_each, run_concurrently
from pricemend.sources.capture_csv import (
    get_accepted_rows,
    parse_exports,
    get_rejected_lines,
)
from pricemend.sources.published import Table
from pricemend.sources.workspace import create_local_df, materialize
from pricemend.streaming.base import (
    FileStreamJob,
    StreamJob,
    append_new_messages,
    is_new_batch,
)

_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, n_lines bigint, n_skipped bigint, n_rejected bigint, "
    "n_accepted bigint, n_priced bigint, first_captured_at timestamp_ntz, "
    "last_captured_at timestamp_ntz"
)


class ExportIngest(FileStreamJob):
    """Ingest CSV files from ``inbox`` into the ``captures``, ``quarantine`` and ``ledger`` tables."""

    def __init__(self, spark: SparkSession, folder: str, inbox: str) -> None:
        super().__init__(spark, folder, inbox)
        self.tables = {
            name: Table(spark, f"{folder}/{name}")
            for name in ("captures", "quarantine", "ledger")
        }

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = parse_exports(batch_df, self.inbox)
        outputs = {
            "captures": add_capture_date(get_accepted_rows(lines_df)),
            "quarantine": get_rejected_lines(lines_df),
            "ledger": _build_ledger(lines_df),
        }
        run_for_each(
            batch_df.sparkSession,
            [
                name
                for name, table in self.tables.items()
                if is_new_batch(table, batch_id)
            ],
            lambda name: self.tables[name].append(outputs[name], batch_id=batch_id),
        )

    def result(self) -> DataFrame:
        ledger = self.tables["ledger"]
        return (
            ledger.read()
            if ledger.exists()
            else create_local_df(self.spark, [], _LEDGER_SCHEMA)
        )


def _build_ledger(lines_df: DataFrame) -> DataFrame:
    status = col("status")
    is_accepted = status == "accepted"
    return lines_df.groupBy("file_id", "file_name").agg(
        count("*").alias("n_lines"),
        count_if(status.isin("header", "skipped")).alias("n_skipped"),
        count_if(status == "rejected").alias("n_rejected"),
        count_if(is_accepted).alias("n_accepted"),
        count_if(is_accepted & isnotnull("price")).alias("n_priced"),
        F.min(when(is_accepted, col("captured_at"))).alias("first_captured_at"),
        F.max(when(is_accepted, col("captured_at"))).alias("last_captured_at"),
    )


class CaptureIngest(StreamJob):
    """Deduplicate and ingest feed messages, cleaning those with a valid price and quarantining the rest as is."""

    def __init__(
        self, spark: SparkSession, folder: str, rate_median: float | None
    ) -> None:
        super().__init__(spark, folder)
        self.rate_median = rate_median
        self.captures = Table(spark, f"{folder}/captures", "capture_date")
        self.quarantine = Table(spark, f"{folder}/quarantine", "capture_date")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return add_capture_date(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_df = materialize(distinct_messages(batch_df))
        capture_dates = self.captures.partitions_of(messages_df)
        has_valid_price = isnotnull("price") & (col("price") >= 0)
        cleaned_df = apply_cleaning_rules(
            messages_df.filter(has_valid_price), self.rate_median
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_new_messages(
                self.captures, cleaned_df, capture_dates, batch_id
            ),
            lambda: append_new_messages(
                self.quarantine,
                messages_df.filter(~has_valid_price),
                capture_dates,
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.captures.read()
