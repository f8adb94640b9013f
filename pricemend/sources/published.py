"""Versioned outputs with atomic commits.

Every write goes to a new numbered folder and is committed by a small marker file, which is written
last. A run that fails partway therefore leaves the previous version intact, and a rerun replaces
the output without deleting anything::

    prices/version=000001-5f3a9c1e/capture_date=2024-03-07/part-....parquet
    prices/version=000001-5f3a9c1e/_PUBLISHED
    prices/version=000002-b07d2e44/...             uncommitted, so readers ignore it
    prices/_versions/000002                        contains the name of that folder

Version numbers under ``_versions`` are contiguous, so binary search finds the latest without a
directory listing. Each table supports one writer at a time. Old versions are not cleaned up automatically.
"""

from __future__ import annotations

import logging
import threading
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricemend.sources import files
from pricemend.sources.workspace import create_local_df

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_PREFIX = "version="

# Number of appends after which a ``MergeOnReadTable`` is compacted.
COMPACTION_THRESHOLD = 50
# Maximum number of active folders per partition or unpartitioned table, regardless of append count.
MAX_FOLDERS = 10

Validator = Callable[[DataFrame], object]

_log = logging.getLogger(__name__)
_version_lock = threading.Lock()


class NotPublishedError(FileNotFoundError):
    """Raised when a required output has no committed version."""


@dataclass
class Version:
    """One version of an output: its folder and its commit metadata (``notes``)."""

    folder: str
    notes: dict[str, Any] = field(default_factory=dict)


def _version_entry_path(root: str, number: int) -> str:
    return f"{root}/_versions/{number:06d}"


def _get_latest_version_number(spark: SparkSession, root: str) -> int:
    """Return the latest version number, committed or not, or 0 if there are no versions."""

    def is_unused(number: int) -> bool:
        return not files.exists(spark, _version_entry_path(root, number))

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused) - 1
    )


def find_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest committed version at ``root``, or None if there is none."""
    for number in range(_get_latest_version_number(spark, root), 0, -1):
        folder = f"{root}/{files.read_json(spark, _version_entry_path(root, number))}"
        if files.exists(spark, f"{folder}/{_COMMIT_MARKER}"):
            return Version(folder, files.read_json(spark, f"{folder}/{_COMMIT_MARKER}"))
    return None


def current_version(spark: SparkSession, root: str) -> Version:
    """Return the latest committed version at ``root``, or raise ``NotPublishedError``."""
    version = find_version(spark, root)
    if version is None:
        raise NotPublishedError(f"nothing has been published at {root}")
    return version


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block exits without an error."""
    with _version_lock:
        number = 1 + _get_latest_version_number(spark, root)
        name = f"{_VERSION_PREFIX}{number:06d}-{uuid.uuid4().hex[:8]}"
        files.create_json(spark, _version_entry_path(root, number), name)
    staged = Version(f"{root}/{name}")
    yield staged
    files.create_json(spark, f"{staged.folder}/{_COMMIT_MARKER}", staged.notes)
    _log.info("published %s", staged.folder)


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table, optionally partitioned by one non-null date or integer column.

    The commit marker lists the table's data folders, so a write can reuse unchanged partitions from
    earlier versions. When too many folders accumulate, the write compacts the newest ones into its own
    output. Each write accepts an optional ``validator``, which receives the written data and may raise to
    abort the commit. Extra keyword arguments (``notes``) are metadata committed atomically with the data,
    which jobs use to track progress. Disable ``rebalances`` if the input is already grouped by partition.
    """

    spark: SparkSession
    root: str
    partition_by: str | None = None
    rebalances: bool = True

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return find_version(self.spark, self.root) is not None

    def note(self, name: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for ``name``, or ``default`` if it is not set."""
        version = find_version(self.spark, self.root)
        return version.notes.get(name, default) if version else default

    def folders(self) -> list[str]:
        """Return the current version's data folders. All other data under the root is obsolete."""
        return [f"{self.root}/{folder}" for folder in self.note("folders", [])]

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        notes = current_version(self.spark, self.root).notes
        folders = notes["folders"]
        if partitions is not None:
            folders = _filter_folders_by_partition(folders, partitions)
        return self._scan(folders, StructType.fromJson(notes["schema"]))

    def read_or_empty(
        self, template_df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the table if it exists; otherwise return an empty DataFrame with ``template_df``'s schema."""
        return (
            self.read(partitions)
            if self.exists()
            else self._scan([], template_df.schema)
        )

    def replace(
        self, df: DataFrame, validator: Validator | None = None, **notes: Any
    ) -> None:
        """Overwrite the table with ``df``."""
        self._publish(df, lambda folders: [], validator, notes)

    def append(
        self, df: DataFrame, validator: Validator | None = None, **notes: Any
    ) -> None:
        """Append ``df`` to the table."""
        self._publish(df, lambda folders: folders, validator, notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable,
        validator: Validator | None = None,
        **notes: Any,
    ) -> None:
        """Drop the given partitions and append ``df``, keeping the rows of all other partitions."""

        def exclude_replaced(folders: list[str]) -> list[str]:
            replaced = set(_filter_folders_by_partition(folders, partitions))
            return [folder for folder in folders if folder not in replaced]

        self._publish(df, exclude_replaced, validator, notes)

    def _publish(
        self,
        df: DataFrame,
        keep: Callable[[list[str]], list[str]],
        validator: Validator | None,
        notes: dict[str, Any],
    ) -> None:
        base_version = find_version(self.spark, self.root)
        base_notes = base_version.notes if base_version else {"folders": []}
        retained = keep(base_notes["folders"])
        if (
            retained
            and StructType.fromJson(base_notes["schema"]).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(f"the rows do not have the columns of {self.root}")
        rewrites = defaultdict(
            int, zip(base_notes["folders"], base_notes.get("rewrites", []))
        )
        to_compact, new_rewrites = _plan_compaction(retained, rewrites)
        retained = [folder for folder in retained if folder not in to_compact]
        df = (
            df.unionByName(self._scan(to_compact, df.schema).hint("rebalance"))
            if to_compact
            else df
        )
        with new_version(self.spark, self.root) as staged:
            added = self._write(df, staged.folder)
            if validator:
                validator(self._scan(added, df.schema))
            if find_version(self.spark, self.root) != base_version:
                raise RuntimeError(f"another job changed {self.root} during this write")
            counts = [rewrites[folder] for folder in retained] + [
                new_rewrites[_get_partition_value(folder)] for folder in added
            ]
            manifest = {
                "folders": retained + added,
                "rewrites": counts,
                "schema": df.schema.jsonValue(),
            }
            staged.notes = base_notes | notes | manifest

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        """Write ``df`` and return its data folders, relative to the table root."""
        version = folder.removeprefix(f"{self.root}/")
        if self.partition_by is None:
            df.write.parquet(folder)
            return [version]
        # Rebalancing produces one file per small partition and splits large partitions across tasks.
        output_df = df.hint("rebalance", self.partition_by) if self.rebalances else df
        output_df.write.partitionBy(self.partition_by).parquet(folder)
        names = files.list_names(self.spark, folder)
        return [
            f"{version}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        read_schema = StructType(list(schema)).add("version", "string")
        reader = self.spark.read.schema(read_schema).option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders)).select(
            schema.names
        )


def _get_partition_value(folder: str) -> str:
    """Return a folder's partition value as a string, which is empty for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def _filter_folders_by_partition(folders: list[str], partitions: Iterable) -> list[str]:
    partition_values = {str(value) for value in partitions}
    return [
        folder for folder in folders if _get_partition_value(folder) in partition_values
    ]


def _plan_compaction(
    folders: list[str], rewrites: Mapping[str, int]
) -> tuple[list[str], Mapping[str, int]]:
    """Return the folders to compact and the resulting rewrite count for each partition.

    When a partition reaches ``MAX_FOLDERS``, its newest folder is compacted with the older folders that have
    the lowest rewrite count. This limits write amplification, as older, larger folders are rewritten less and
    less often: no row is rewritten more than 12 times in 100,000 appends.
    """
    by_partition = defaultdict(list)
    to_compact = []
    new_rewrites = defaultdict(int)
    for folder in folders:
        by_partition[_get_partition_value(folder)].append(folder)
    for partition, (*older, newest) in by_partition.items():
        if len(older) + 1 >= MAX_FOLDERS:
            min_rewrites = min(rewrites[folder] for folder in older)
            to_compact += [
                *(folder for folder in older if rewrites[folder] == min_rewrites),
                newest,
            ]
            new_rewrites[partition] = min_rewrites + 1
    return to_compact, new_rewrites


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends updates and merges them on read, so write cost scales with the update size.

    ``fold`` merges the rows for each key into one and must be safe to reapply to its own output. It runs
    on every read and is also used to compact the table after every ``fold_every`` updates.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame]
    fold_every: int = COMPACTION_THRESHOLD

    def read(self) -> DataFrame:
        """Return the merged row for each key."""
        return self.fold(self.table.read())

    def update(self, updates_df: DataFrame, **notes: Any) -> None:
        """Commit ``updates_df`` and the ``notes`` metadata atomically, compacting the table when due."""
        n_updates = self.table.note("n_updates", 0)
        if n_updates > self.fold_every:
            self.table.replace(
                self.fold(self.table.read().unionByName(updates_df)),
                n_updates=1,
                **notes,
            )
        else:
            self.table.append(updates_df, n_updates=n_updates + 1, **notes)
