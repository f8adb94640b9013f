"""Clean raw captures for modelling without dropping any rows."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from pricemend.functions.prices import clip, log1p_amount
from pricemend.functions.times import capture_date
from pricemend.operators.quantiles import table_median, table_quantiles, table_values_at
from pricemend.schema import (
    ATTRIBUTE_COLUMNS,
    CAPTURE_KEY,
    FLAG_COLUMNS,
    SPARSE_COLUMNS,
    get_existing_columns,
    require_columns,
)

UNKNOWN_BRAND = "unknown"
LOWER_CAP, UPPER_CAP = 0.01, 0.99
REQUIRED_COLUMNS = (*CAPTURE_KEY, "price", "cat_id")


@dataclass(frozen=True)
class Caps:
    """Bounds for clipping outliers. A bound is None if there were no values to fit it on."""

    lower: float | None
    upper: float | None


def drop_sparse_columns(rows: DataFrame) -> DataFrame:
    """Drop the stock columns, which are almost never populated."""
    return rows.drop(*SPARSE_COLUMNS)


def encode_flags(rows: DataFrame) -> DataFrame:
    """Encode each flag as 1 if it is exactly ``t`` and 0 otherwise, including nulls."""
    return rows.withColumns(
        {
            flag: col(flag).eqNullSafe("t").cast("int")
            for flag in get_existing_columns(rows, FLAG_COLUMNS)
        }
    )


def fill_brand(rows: DataFrame) -> DataFrame:
    """Fill null brands with ``unknown``. Empty strings are preserved as valid brands."""
    return rows.fillna({"brand": UNKNOWN_BRAND}) if "brand" in rows.columns else rows


def response_rate_median(rows: DataFrame) -> float | None:
    """Return the exact median ``shop_response_rate``, or None if the column is missing or all null."""
    if "shop_response_rate" not in rows.columns:
        return None
    return table_median(rows, "shop_response_rate")


def fill_response_rate(rows: DataFrame, median: float | None) -> DataFrame:
    """Impute null ``shop_response_rate`` values with ``median``."""
    if median is None or "shop_response_rate" not in rows.columns:
        return rows
    return rows.withColumn(
        "shop_response_rate", coalesce("shop_response_rate", lit(median))
    )


def add_capture_date(rows: DataFrame) -> DataFrame:
    """Add ``capture_date``, the date part of ``captured_at``."""
    return rows.withColumn("capture_date", capture_date())


def add_log_price(rows: DataFrame) -> DataFrame:
    """Add ``log_price`` as ln(1 + price), the training label for both model tiers."""
    return rows.withColumn("log_price", log1p_amount(col("price")))


def apply_cleaning_rules(rows: DataFrame, rate_median: float | None) -> DataFrame:
    """Apply all cleaning rules using the given response-rate median.

    The rules are stateless, so they also work on streams. Rules for missing optional columns are skipped.
    """
    return (
        rows.transform(drop_sparse_columns)
        .transform(encode_flags)
        .transform(fill_brand)
        .transform(fill_response_rate, rate_median)
        .transform(add_capture_date)
        .transform(add_log_price)
    )


def require_history_columns(history: DataFrame) -> None:
    """Raise a descriptive error if a required timestamp, ID, price or category column is missing."""
    require_columns(history, REQUIRED_COLUMNS, "a price history")


def clean(history: DataFrame) -> DataFrame:
    """Validate and clean a price history using its own response-rate median."""
    require_history_columns(history)
    return apply_cleaning_rules(history, response_rate_median(history))


def fit_caps(
    rows: DataFrame,
    column: str = "price",
    lower_quantile: float = LOWER_CAP,
    upper_quantile: float = UPPER_CAP,
) -> Caps:
    """Compute caps as exact table-wide quantiles of ``column``."""
    return Caps(*table_quantiles(rows, column, lower_quantile, upper_quantile))


def fit_caps_and_rate_median(rows: DataFrame) -> tuple[Caps, float | None]:
    """Compute the default ``fit_caps`` and ``response_rate_median`` results with shared scans."""
    probabilities = [Fraction(str(p)) for p in (LOWER_CAP, UPPER_CAP, 0.5)]
    columns = get_existing_columns(rows, ["price", "shop_response_rate"])
    quantiles = table_values_at(
        rows, columns, lambda count: [(count - 1) * p for p in probabilities]
    )
    defaults = [None] * len(probabilities)
    return (
        Caps(*quantiles.get("price", defaults)[:2]),
        quantiles.get("shop_response_rate", defaults)[2],
    )


def apply_caps(rows: DataFrame, caps: Caps, column: str = "price") -> DataFrame:
    """Cast ``column`` to double and clip it to the caps. Capping ``price`` also recomputes ``log_price``."""
    capped = rows.withColumn(
        column, clip(col(column).cast("double"), caps.lower, caps.upper)
    )
    return add_log_price(capped) if column == "price" else capped


def extract_outage_anchors(outage: DataFrame) -> DataFrame:
    """Return the outage rows that have a price, cleaned using their own response-rate median."""
    anchors = outage.filter(isnotnull("price"))
    return apply_cleaning_rules(anchors, response_rate_median(anchors))


def extract_outage_gaps(outage: DataFrame) -> DataFrame:
    """Return the outage rows with a null price. Their attributes are unverified, so they are dropped."""
    return add_capture_date(
        outage.filter(isnull("price")).drop(*SPARSE_COLUMNS, *ATTRIBUTE_COLUMNS)
    )
