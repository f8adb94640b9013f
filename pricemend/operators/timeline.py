"""Skew-tolerant window aggregates over each variant's preceding and following captures.

A window partitioned by variant would sort all captures of a hot key in one task. Such variants
are split into short time slices instead: a window runs within each slice, and its result is combined
with the other slices' aggregates, using one summary row per slice. All other variants use a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, floor, struct, when

from pricemend.functions.times import epoch_seconds
from pricemend.operators.skew import dispatch_by_group_size, join_lookup
from pricemend.sources.workspace import materialize

SLICE_SECONDS = 60


@dataclass(frozen=True)
class WindowScan:
    """A running aggregate over the rows strictly before, or strictly after, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def frame(self, partition_cols: Sequence[str], order_col: str) -> WindowSpec:
        """Build the window spec. Lookahead sorts descending, as only an expanding frame runs in linear time."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_capture(*columns: str, where: Column | None = None) -> WindowScan:
    """Build a scan that returns a struct of ``captured_at`` and ``columns`` from the previous matching row."""
    return WindowScan(_capture_struct_when(columns, where), F.max, coalesce)


def next_capture(*columns: str, where: Column | None = None) -> WindowScan:
    """Build a scan that returns a struct of ``captured_at`` and ``columns`` from the next matching row."""
    return WindowScan(
        _capture_struct_when(columns, where), F.min, coalesce, looks_ahead=True
    )


def count_before(where: Column) -> WindowScan:
    """Build a scan that counts the preceding rows matching ``where``; null for a variant's first row."""
    return WindowScan(
        where.cast("bigint"),
        F.sum,
        lambda left, right: coalesce(left + right, left, right),
    )


# ``scanner(rows, name=WindowScan, ...)`` adds one column per keyword argument.
Scanner = Callable[..., DataFrame]


def scan_variant_timelines(
    rows: DataFrame, transform: Callable[[DataFrame, Scanner], DataFrame]
) -> DataFrame:
    """Apply ``transform(rows, scanner)``, where ``scanner`` evaluates window scans within each variant.

    ``transform`` must deduplicate on ``model_id`` and ``captured_at`` before scanning. That makes the
    ordering deterministic and stops a heavily duplicated capture from skewing a window partition.
    """
    return dispatch_by_group_size(
        rows,
        ["model_id"],
        small=lambda df: transform(df, _scan_single_window),
        large=lambda df: transform(df, _scan_in_slices),
    )


def _capture_struct_when(columns: Sequence[str], where: Column | None) -> Column:
    capture = struct("captured_at", *columns)
    return capture if where is None else when(where, capture)


def _scan_single_window(rows: DataFrame, **scans: WindowScan) -> DataFrame:
    return rows.withColumns(
        {
            name: scan.aggregate(scan.value).over(
                scan.frame(["model_id"], "captured_at")
            )
            for name, scan in scans.items()
        }
    )


def _scan_in_slices(rows: DataFrame, **scans: WindowScan) -> DataFrame:
    slice_key = ["model_id", "_slice"]
    slice_index = floor(epoch_seconds(col("captured_at")) / SLICE_SECONDS)
    sliced = materialize(rows.withColumn("_slice", slice_index))

    slice_aggs, carry_cols, result_cols = [], {}, {}
    for name, scan in scans.items():
        carry_name = f"_far_{name}"
        slice_aggs.append(scan.aggregate(scan.value).alias(carry_name))
        carry_cols[carry_name] = scan.aggregate(col(carry_name)).over(
            scan.frame(["model_id"], "_slice")
        )
        within_slice = scan.aggregate(scan.value).over(
            scan.frame(slice_key, "captured_at")
        )
        result_cols[name] = scan.combine(within_slice, col(carry_name))

    cross_slice_aggs = (
        sliced.groupBy(*slice_key).agg(*slice_aggs).withColumns(carry_cols)
    )
    return (
        join_lookup(sliced, cross_slice_aggs, slice_key)
        .withColumns(result_cols)
        .drop("_slice", *carry_cols)
    )
