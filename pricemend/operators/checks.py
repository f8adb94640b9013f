"""Data quality checks that jobs run on their input, and on their output before publishing it."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, isnull, xxhash64


class DataCheckError(RuntimeError):
    """Raised when a result fails a data quality check, which prevents it from being published."""


def content_digest(df: DataFrame, *settings: object) -> str:
    """Return a short hash of the rows and settings that is independent of row order."""
    totals = df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first()
    return hashlib.sha256(repr((*totals, *settings)).encode()).hexdigest()[:16]


def expect_equal(description: str, actual: object, expected: object) -> None:
    """Raise ``DataCheckError`` if ``actual`` differs from ``expected``."""
    if actual != expected:
        raise DataCheckError(f"{description}: found {actual}, expected {expected}")


def expect_no_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise ``DataCheckError`` with an example row if ``invalid_df`` is not empty."""
    example = invalid_df.take(1)
    if example:
        raise DataCheckError(f"{message}, for example {example[0].asDict()}")


def expect_unique_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``DataCheckError`` if any key is duplicated or contains a null."""
    is_invalid = col("count") > 1
    for column in key_cols:
        is_invalid |= isnull(column)
    invalid_df = df.groupBy(*key_cols).count().filter(is_invalid)
    expect_no_rows(invalid_df, f"the key ({', '.join(key_cols)}) repeats or is null")
