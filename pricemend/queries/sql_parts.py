"""SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

CAPTURE_KEY_SQL = "captured_at, shop_id, item_id, model_id"
CAPTURE_DATE_SQL = "CAST(captured_at AS DATE)"
NEWEST_FIRST = "captured_at DESC, row_id DESC"
PRICE_STDDEV_SQL = (
    "CASE WHEN min(price) < max(price) THEN stddev_samp(price) ELSE 0 END"
)
DISTINCT_MESSAGES_SQL = "(SELECT DISTINCT * FROM capture_feed)"

# Union of history and feed. On timestamp ties, the higher (from_feed, id) is treated as more recent.
ALL_CAPTURES_SQL = f"""(
    SELECT 0 AS from_feed, row_id AS id, * EXCLUDE (row_id) FROM price_history
    UNION ALL BY NAME
    SELECT 1 AS from_feed, message_id AS id, * EXCLUDE (message_id, sent_at) FROM {DISTINCT_MESSAGES_SQL}
)"""
ALL_CAPTURES_NEWEST_FIRST = "captured_at DESC, from_feed DESC, id DESC"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def last_non_null_sql(column: str, order_by: str = NEWEST_FIRST) -> str:
    """Build a SQL aggregate for the latest non-null value of ``column``."""
    return f"first({column} ORDER BY {order_by}) FILTER (WHERE {column} IS NOT NULL)"


def log1p_sql(column: str) -> str:
    """Build SQL for ln(1 + x), yielding null when x is negative."""
    return f"CASE WHEN {column} >= 0 THEN ln(1 + CAST({column} AS DOUBLE)) END"


def price_from_score_sql(score: str) -> str:
    """Build SQL that converts a log1p-scale score to a non-negative price, preserving nulls."""
    return f"CASE WHEN {score} IS NOT NULL THEN greatest(exp({score}) - 1, 0) END"


def round_to_bigint_sql(value: str) -> str:
    """Build SQL that rounds half to even and casts to BIGINT, clamping large values to avoid overflow."""
    return f"CAST(CASE WHEN {value} >= 2 ** 63 THEN 2 ** 63 - 1024 ELSE round_even({value}, 0) END AS BIGINT)"


def error_metrics_sql(prediction: str) -> str:
    """Build SQL aggregates for MAE, RMSE, MAPE and median absolute error against ``price``."""
    abs_error = f"abs(price - CAST({prediction} AS DOUBLE))"
    return f"""
        avg({abs_error}) AS mae,
        sqrt(avg(pow({abs_error}, 2))) AS rmse,
        100 * avg(CASE WHEN price > 0 THEN {abs_error} / price END) AS mape_pct,
        median({abs_error}) AS median_ae"""


def price_anomalies_sql(relation: str) -> str:
    """Build SQL for rows priced above 3x or below 1/3 of the historical variant median (item median as fallback)."""
    return f"""
    SELECT *, coalesce(of_variant, of_item) AS usual_price,
           CASE WHEN of_variant IS NULL THEN 'item' ELSE 'variant' END AS basis,
           CASE WHEN price > usual_price THEN 'high' ELSE 'low' END AS direction
    FROM {relation}
    LEFT JOIN (
        SELECT model_id, median(price) AS of_variant FROM price_history
        GROUP BY model_id HAVING count(price) >= 5
    ) USING (model_id)
    LEFT JOIN (
        SELECT item_id, median(price) AS of_item FROM price_history
        GROUP BY item_id HAVING count(price) >= 5
    ) USING (item_id)
    WHERE usual_price > 0 AND (price > 3 * usual_price OR price < usual_price / 3)"""
