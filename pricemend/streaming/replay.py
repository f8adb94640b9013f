"""Backfill a streaming job's tables by replaying a stored table through it.

The input is split into batches. The job stops after each batch and resumes from its checkpoint
for the next, exactly as it does when run on a schedule.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricemend.functions.times import epoch_seconds
from pricemend.sources.archives import restore_exports
from pricemend.streaming.base import FileStreamJob, StreamJob

NUM_REPLAY_BATCHES = 3


def split_into_batches(
    df: DataFrame, split_key: Column, count: int = NUM_REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into up to ``count`` equal-width ranges of ``split_key``, which must be a non-null integer."""
    min_key, max_key = df.agg(F.min(split_key), F.max(split_key)).first()
    if min_key is None:
        yield df
        return
    boundaries = sorted(
        {min_key + (max_key - min_key + 1) * i // count for i in range(count + 1)}
    )
    for start, end in pairwise(boundaries):
        yield df.filter(split_key.between(start, end - 1))


def replay(
    job: StreamJob,
    df: DataFrame,
    schema: str,
    time_col: str,
    count: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Stream ``df`` through ``job`` in batches ordered by ``time_col``, and return the job's result."""
    inbox = f"{job.folder}/inbox"
    for batch_df in split_into_batches(df, epoch_seconds(col(time_col)), count):
        batch_df.write.mode("append").parquet(inbox)
        job.catch_up(job.spark.readStream.schema(schema).parquet(inbox))
    return job.result()


def replay_exports(
    job: FileStreamJob, archive_df: DataFrame, count: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay archived export files through the job's inbox in batches, and return the job's result."""
    for batch_df in split_into_batches(archive_df, col("file_id"), count):
        restore_exports(batch_df, job.inbox)
        job.catch_up(job.source())
    return job.result()
