"""Helpers for per-document span arrays. A span is a ``start`` and an exclusive ``end``, as zero-based word offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    greatest,
    lit,
    size,
    sort_array,
    try_element_at,
    when,
)

from pricemend.llm.frames import MAX_BROADCAST_IDS, stage

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended_last = last.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended_last)
        return when(span.start <= last.end, merged).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), array().cast(SPANS_TYPE), merge_or_append)


def broadcast_if_small(doc_spans: DataFrame) -> DataFrame:
    """Stage a DataFrame of ``doc_id`` and span arrays for a join with the documents.

    Broadcasts it if the total number of ids and spans is small enough, which avoids shuffling the texts.
    """
    doc_spans = stage(doc_spans)
    n_entries = sum(
        (size(name) for name in doc_spans.columns if name != "doc_id"), lit(1)
    )
    return (
        broadcast(doc_spans)
        if (doc_spans.agg(F.sum(n_entries)).first()[0] or 0) <= MAX_BROADCAST_IDS
        else doc_spans
    )
