"""Per-row price formulas. Missing values stay null throughout and never become NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expm1, least, lit, log1p, rint, when

# A price above or below its baseline by more than this factor is an anomaly.
ANOMALY_RATIO = 3.0

# The largest double that fits in a bigint.
MAX_PRICE = float(2**63 - 1024)


def log1p_amount(amount: Column) -> Column:
    """Return ln(1 + amount) for a price or count, or null if it is negative (a sentinel for hidden values)."""
    return when(amount >= 0, log1p(amount))


def clip(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clip ``value`` to the bounds, preserving nulls. A bound of None leaves that side unbounded."""
    return (
        when(value < lit(lower), lower).when(value > lit(upper), upper).otherwise(value)
    )


def floor_at_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def price_from_score(score: Column) -> Column:
    """Convert a predicted ln(1 + price) back to a non-negative price."""
    return expm1(floor_at_zero(score))


def round_price(price: Column) -> Column:
    """Round half to even and cast to bigint, clipping out-of-range values so overflow cannot fail the job."""
    return rint(clip(price, -MAX_PRICE, MAX_PRICE)).cast("bigint")


def ratio_or_one(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise 1."""
    return when(denominator > 0, numerator / denominator).otherwise(1.0)


def discount_depth(price: Column, list_price: Column) -> Column:
    """Return the discount as a fraction of the list price (0 to 1), or 0 if either price is unusable."""
    discount_rate = (list_price.cast("double") - price) / list_price
    return when(
        (list_price > 0) & (price < list_price), least(discount_rate, lit(1.0))
    ).otherwise(0.0)


def has_promotion(promotion_id: Column) -> Column:
    """Return 1 if the promotion id is positive, otherwise 0."""
    return when(promotion_id > 0, 1).otherwise(0)


def anomaly_direction(
    price: Column, baseline: Column, ratio: float = ANOMALY_RATIO
) -> Column:
    """Label a price ``high`` or ``low`` if it differs from a positive baseline by more than a factor of ``ratio``."""
    direction = when(price > baseline * ratio, "high").when(
        price * ratio < baseline, "low"
    )
    return when(baseline > 0, direction)
