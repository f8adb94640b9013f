"""Date and time arithmetic on capture timestamps.

Capture timestamps are wall-clock times (``timestamp_ntz``). ``timestamp_diff`` and ``date_trunc`` are
avoided because they convert through the session time zone and shift values near DST transitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, lit, make_dt_interval, to_date

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)


def capture_date() -> Column:
    """Return the date of ``captured_at``, aliased as ``capture_date``."""
    return to_date("captured_at").alias("capture_date")


def get_capture_date(df: DataFrame) -> Column:
    """Return the ``capture_date`` column if ``df`` has it, to allow partition pruning; otherwise derive it."""
    return col("capture_date") if "capture_date" in df.columns else capture_date()


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01, without time zone conversion."""
    return (timestamp - timestamp_ntz_literal(EPOCH)).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )
