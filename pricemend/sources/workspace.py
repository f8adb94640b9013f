"""Shared storage for intermediate results.

All data is stored under ``spark.checkpoint.dir``, so it survives executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricemend.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_LOCAL_RELATION_ROWS = 1_000

_shared_folder_lock = threading.Lock()
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and ensure Spark uses it for checkpoints.

    If none is configured, only a local-mode session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (spark.conf.get(SHARED_FOLDER_SETTING, None) or "").rstrip("/")
    with _shared_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                not checkpoint_dir
                or urlparse(configured_dir).path not in checkpoint_dir
            ):
                sc.setCheckpointDir(configured_dir)
            return configured_dir
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricemend-"))
        return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/pricemend/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, registered for cleanup by the enclosing ``scratch_scope``, if any."""
    path = new_shared_path(spark, "scratch")
    _scratch_folders.get([]).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics, so the result is broadcast
    only when it is small. It also enables column pruning in later scans.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize a typically small DataFrame, returning a local relation if it has at most 1,000 rows."""
    stored_df = materialize(df)
    rows = stored_df.take(_MAX_LOCAL_RELATION_ROWS + 1)
    return (
        stored_df
        if len(rows) > _MAX_LOCAL_RELATION_ROWS
        else create_local_df(df.sparkSession, rows, df.schema)
    )


def checkpoint(df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and ordering.

    An enclosing ``scratch_scope`` cleans up the files. ``replacing`` is an earlier result of this function
    that is no longer needed; its files are deleted as soon as the new checkpoint is written.
    """
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _scratch_folders.get([]).append(_get_checkpoint_dir(checkpointed_df))
    if replacing is not None:
        _delete_folder(df.sparkSession, _get_checkpoint_dir(replacing))
    return checkpointed_df


def remove_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files of ``rdd``. The RDD must not be used afterwards."""
    if folder := rdd.getCheckpointFile():
        _delete_folder(spark, folder)


def _get_checkpoint_dir(checkpointed_df: DataFrame) -> str:
    return checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, path = files.locate(spark, folder)
    fs.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate results that were created inside the block.

    Intended for work that publishes its outputs. DataFrames built in the block must not be used after it.
    """
    scratch_paths: list[str] = []
    token = _scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in scratch_paths:
            _delete_folder(spark, path)


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
