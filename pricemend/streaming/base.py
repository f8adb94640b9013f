"""Base classes and helpers for streaming jobs.

Captures can arrive weeks late and must never be dropped, so watermarks cannot be used to evict state.
Jobs therefore keep unbounded state in tables instead of Spark's state store, and update them in
``foreachBatch``. Non-idempotent writes commit the batch ID atomically with the data, so a batch
that Spark retries after a restart is applied to each table exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pricemend.operators.skew import filter_by_keys
from pricemend.sources.published import Table
from pricemend.sources.text_files import stream_text
from pricemend.sources.workspace import scratch_scope


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one folder."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one transformed micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Keyword arguments go to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class FileStreamJob(StreamJob):
    """Base class for jobs that stream text files from ``inbox``. Files are never split across batches."""

    def __init__(self, spark: SparkSession, folder: str, inbox: str) -> None:
        super().__init__(spark, folder)
        self.inbox = inbox

    def source(self) -> DataFrame:
        """Return the job's input stream."""
        return stream_text(self.spark, self.inbox)


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether this batch is not yet committed to ``table``. Spark only retries the latest batch."""
    last_batch_id = table.note("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.root} is ahead of the job's checkpoint, which must have been lost"
        )
    return batch_id > last_batch_id


def filter_new_messages(messages_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the messages whose ID is not in ``existing_df``.

    IDs increase with send time, so filtering on the batch's ID range lets the scan skip most files.
    """
    min_id, max_id = messages_df.agg(F.min("message_id"), F.max("message_id")).first()
    existing_ids_df = existing_df.filter(
        col("message_id").between(min_id, max_id)
    ).select("message_id")
    return messages_df.join(
        filter_by_keys(existing_ids_df, messages_df, ["message_id"]),
        "message_id",
        "left_anti",
    )


def append_new_messages(
    table: Table, messages_df: DataFrame, capture_dates: list, batch_id: int
) -> None:
    """Append the messages that are not yet in ``table``. The input must already be deduplicated.

    Duplicates share a ``capture_date``, so only the partitions in the batch's ``capture_dates`` are scanned.
    """
    if is_new_batch(table, batch_id):
        table.append(
            filter_new_messages(
                messages_df, table.read_or_empty(messages_df, capture_dates)
            ),
            batch_id=batch_id,
        )
