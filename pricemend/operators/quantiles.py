"""Exact medians and quantiles for groups of any size.

Sorting a group's values moves them all into one task, so it is only used for groups whose row count
is known to be small. Larger groups and whole tables use a histogram search instead: count the values
per bucket, keep the buckets containing the target positions, and split those until each contains a
single distinct value. Every pass is a regular aggregation with a map-side combine, and two or three
passes are enough in practice.

A *position* is a zero-based index into the sorted non-null values; fractional positions interpolate linearly.
A *span* is a run of ``size`` sorted values, from ``low`` to ``high``, beginning at position ``start``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    floor,
    get,
    isnotnull,
    lit,
    log1p,
    nanvl,
    shiftright,
    signum,
    sort_array,
    try_divide,
    when,
)

from pricemend.operators.skew import (
    dispatch_by_group_size,
    get_group_limit,
    join_lookup,
)
from pricemend.sources.workspace import materialize_small, create_local_df, materialize

_FIRST_PASS_BUCKETS_PER_LOG_UNIT = 256
_BUCKETS_PER_SPLIT = 4096
_NAMED_SPAN_SCHEMA = "name string, start bigint, size bigint, low double, high double"


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    *aggregates: Column,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(*aggregates)`` plus exact ``medians`` (output name to input column).

    Pass ``sizes`` to skip counting the rows per group; see ``dispatch_by_group_size``.
    """

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        arrays = [
            sort_array(collect_list(_as_double(column))).alias(name)
            for name, column in medians.items()
        ]
        return (
            small_df.groupBy(*keys)
            .agg(*aggregates, *arrays)
            .withColumns({name: _median_of_sorted(name) for name in medians})
        )

    def aggregate_large_groups(large_df: DataFrame) -> DataFrame:
        summary = (
            large_df.groupBy(*keys)
            .agg(*aggregates, F.count("*").alias("_rows"))
            .drop("_rows")
        )
        for name, column in medians.items():
            median_df = _search_groups(
                _select_non_null_values(large_df, keys, column),
                keys,
                lambda n: [(n - 1) / 2],
            )
            summary = join_lookup(
                summary, median_df.select(*keys, col("picks")[0].alias(name)), keys
            )
        return summary

    return dispatch_by_group_size(
        df, keys, aggregate_small_groups, aggregate_large_groups, sizes
    )


def group_values_at(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    get_positions: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return each group's ``n_values`` and, in ``picks``, its values at ``get_positions(n_values)``.

    Groups with only nulls are omitted. An out-of-range position yields null.
    """

    def sort_small_groups(small_df: DataFrame) -> DataFrame:
        sorted_groups = small_df.groupBy(*keys).agg(
            F.count("*").alias("n_values"),
            sort_array(collect_list("value")).alias("sorted"),
        )
        target_values = [
            _interpolate(position, lambda index: get("sorted", index.cast("int")))
            for position in get_positions(col("n_values"))
        ]
        return sorted_groups.select(
            *keys, "n_values", array(*target_values).alias("picks")
        )

    def search_large_groups(large_df: DataFrame) -> DataFrame:
        return _search_groups(large_df, keys, get_positions)

    return dispatch_by_group_size(
        _select_non_null_values(df, keys, column),
        keys,
        sort_small_groups,
        search_large_groups,
    )


def table_values_at(
    df: DataFrame,
    columns: Sequence[str],
    get_positions: Callable[[int], Sequence[Fraction | int]],
) -> dict[str, list[float]]:
    """Return each column's table-wide values at ``get_positions(non-null count)``, omitting all-null columns.

    All columns are searched in the same passes. Only bounded-size histograms are collected to the driver.
    """
    numeric_df = df.select(*(_as_double(column).alias(column) for column in columns))
    values = _select_non_null_values(
        numeric_df.unpivot([], list(columns), "name", "value"), ["name"], "value"
    )

    root_span = _Span(0, 0, -math.inf, math.inf)
    positions, spans = {}, {}
    for name, buckets in _collect_histograms(values, coarse_bucket()).items():
        positions[name] = get_positions(sum(size for _, _, size in buckets))
        spans[name] = list(root_span.narrowed(buckets, positions[name]))

    while unresolved := [
        (name, *span) for name in spans for span in spans[name] if span.low < span.high
    ]:
        unresolved_df = broadcast(
            create_local_df(df.sparkSession, unresolved, _NAMED_SPAN_SCHEMA)
        )
        candidates = values.join(unresolved_df, "name").filter(
            "value BETWEEN low AND high"
        )
        for name, buckets in _collect_histograms(
            candidates, "start", _finer_bucket(_BUCKETS_PER_SPLIT)
        ).items():
            spans[name] = [
                child
                for parent in spans[name]
                for child in parent.narrowed(buckets, positions[name])
            ]

    def get_value_at(name: str, position: Fraction | int) -> float:
        neighbours = [span.low for span in spans[name] if span.is_needed_for(position)]
        return neighbours[0] + (neighbours[-1] - neighbours[0]) * float(position % 1)

    return {
        name: [get_value_at(name, position) for position in positions[name]]
        for name in positions
    }


def table_quantiles(
    df: DataFrame, column: str, *probabilities: float
) -> list[float | None]:
    """Compute exact table-wide quantiles of a column. Each is None if there are no non-null values."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"quantiles lie between 0 and 1, but {probabilities} were asked for"
        )
    # Use rational arithmetic so floating-point error cannot turn an integer position into a fractional one.
    exact_probabilities = [Fraction(str(p)) for p in probabilities]
    quantiles = table_values_at(
        df, [column], lambda count: [(count - 1) * p for p in exact_probabilities]
    )
    return quantiles.get(column, [None] * len(probabilities))


def table_median(df: DataFrame, column: str) -> float | None:
    """Compute the exact table-wide median of a column, or None if there are no non-null values."""
    return table_quantiles(df, column, 0.5)[0]


class _Span(NamedTuple):
    """A span of one column's sorted values, tracked between passes of the table-wide search."""

    start: int
    size: int
    low: float
    high: float

    def is_needed_for(self, position: Fraction | int) -> bool:
        return self.start - 1 < position < self.start + self.size

    def narrowed(
        self, buckets: Sequence[tuple], positions: Sequence
    ) -> Iterator[_Span]:
        """Yield the sorted ``buckets`` within this span that are needed for any of the ``positions``."""
        if self.low == self.high:
            yield self
            return
        start = self.start
        for low, high, size in buckets:
            if self.low <= low <= self.high:
                child = _Span(start, size, low, high)
                start += size
                if any(map(child.is_needed_for, positions)):
                    yield child


def _collect_histograms(
    values: DataFrame, *bucket_cols: Column | str
) -> dict[str, list[tuple]]:
    """Collect a sorted list of (low, high, size) buckets for each ``name``."""
    bucket_stats = values.groupBy("name", *bucket_cols).agg(*_bucket_extent())
    histograms = defaultdict(list)
    for name, *extent in sorted(
        bucket_stats.select("name", "low", "high", "size").collect()
    ):
        histograms[name].append(tuple(extent))
    return histograms


def _search_groups(
    values: DataFrame,
    keys: Sequence[str],
    get_positions: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Compute the result of ``group_values_at`` by histogram search, tracking the spans in a DataFrame."""
    # Large groups are often a small part of the source table; materialize them to avoid a full scan per pass.
    values = materialize(values)
    value = col("value")
    low = col("low")
    high = col("high")
    start, size = col("start"), col("size")
    positions = get_positions(col("n_values"))
    is_needed = exists(
        array(*positions),
        lambda position: (start - 1 < position) & (position < start + size),
    )

    def select_target_spans(buckets: DataFrame) -> DataFrame:
        """Keep the buckets containing a target position. The input ``start`` must be the parent's offset."""
        window = Window.partitionBy(*keys, "start").orderBy("low")
        with_offsets = buckets.withColumn(
            "start", start + F.sum(size).over(window) - size
        )
        return with_offsets.filter(is_needed).select(
            *keys, "n_values", "start", "size", "low", "high"
        )

    root_span = {
        "n_values": F.sum(size).over(Window.partitionBy(*keys)),
        "start": lit(0),
    }
    buckets = values.groupBy(*keys, coarse_bucket()).agg(*_bucket_extent())
    spans = materialize_small(select_target_spans(buckets.withColumns(root_span)))

    sub_bucket = _finer_bucket(get_group_limit(values.sparkSession))
    while not (unresolved := spans.filter(low < high)).isEmpty():
        candidates = join_lookup(values, unresolved, keys, "inner").filter(
            value.between(low, high)
        )
        buckets = candidates.groupBy(*keys, "n_values", "start", sub_bucket).agg(
            *_bucket_extent()
        )
        spans = materialize_small(
            spans.filter(low == high).unionByName(select_target_spans(buckets))
        )

    def get_value_at(index: Column) -> Column:
        return F.max(when((start <= index) & (index < start + size), low))

    target_values = array(
        *(_interpolate(position, get_value_at) for position in positions)
    )
    return spans.groupBy(*keys, "n_values").agg(target_values.alias("picks"))


def _as_double(column: str) -> Column:
    return col(column).cast("double")


def _select_non_null_values(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Select the keys and non-null values. NaN becomes infinity so it sorts last, as it does in Spark."""
    value = nanvl(_as_double(column), lit(math.inf))
    return df.filter(isnotnull(column)).select(*keys, value.alias("value"))


def _median_of_sorted(array_col: str) -> Column:
    """Return the median of a sorted array, or null if it is empty. Rounding matches Spark's median."""
    lower, upper = (
        get(array_col, shiftright(F.size(array_col) - offset, 1)) for offset in (1, 0)
    )
    return when(lower == upper, lower).otherwise(lower / 2 + upper / 2)


def _interpolate(position: Column, get_value_at: Callable[[Column], Column]) -> Column:
    index = floor(position)
    lower = get_value_at(index)
    upper = get_value_at(ceil(position))
    return lower + (upper - lower) * (position - index)


def _bucket_extent() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    ]


def _log_scale(value: Column) -> Column:
    """Apply an order-preserving signed log transform that spreads prices of all magnitudes evenly."""
    return signum(value) * log1p(F.abs(value))


def coarse_bucket() -> Column:
    """Return the first-pass bucket of ``value``. Buckets are 0.4% wide and preserve sort order."""
    return floor(_log_scale(col("value")) * _FIRST_PASS_BUCKETS_PER_LOG_UNIT)


def _finer_bucket(size_threshold: int) -> Column:
    """Return a value's bucket within its span. The endpoints never share a bucket, so the search terminates.

    A span that is small, or whose endpoints are indistinguishable on the log scale, is split by distinct value.
    """
    value = col("value")
    log_low = _log_scale(col("low"))
    fraction = try_divide(
        _log_scale(value) - log_low, _log_scale(col("high")) - log_low
    )
    return coalesce(
        when(col("size") > size_threshold, floor(fraction * _BUCKETS_PER_SPLIT)), value
    )
