"""Point-in-time features built only from a capture's key and its variant's history on earlier days.

Each variant is first reduced to its latest capture per day, so window partitions are bounded by the number
of days. All features are relative to the last price, which is the baseline a model has to beat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    sort_array,
    weekday,
    when,
)

from pricemend.functions.times import capture_date
from pricemend.operators.daily import compute_daily_closes
from pricemend.operators.skew import join_lookup
from pricemend.schema import CAPTURE_KEY

# Log ratios of the usual (rolling median), previous, list and nearest page-range prices to the last price.
RATIO_FEATURES = ("to_usual", "to_previous", "to_list_price", "to_page_range")
FEATURES = (
    *RATIO_FEATURES,
    "age_days",
    "days_at_price",
    "days_promoted",
    "n_days",
    "change_share",
    "day_of_week",
)

USUAL_PRICE_WINDOW_DAYS = 7
# Price changes more than this factor outside the range of reference prices are treated as unpredictable.
_PREDICTABLE_CHANGE_LIMIT = 1.1

_PAGE_PRICE_COLUMNS = ("price_before_discount", "item_price_min", "item_price_max")


def build_daily_variant_snapshots(history: DataFrame) -> DataFrame:
    """Build an end-of-day snapshot of each variant for every day (``known_on``) it had a positive price.

    ``next_seen_on`` is the date of the variant's next snapshot, or null for the latest one.
    """
    missing_columns = {
        name: lit(None).cast("bigint")
        for name in _PAGE_PRICE_COLUMNS
        if name not in history.columns
    }
    closes = compute_daily_closes(
        history.withColumns(missing_columns).filter(col("price") > 0),
        *_PAGE_PRICE_COLUMNS,
    )
    day, price = col("capture_date"), col("price")
    list_price, page_min, page_max = map(col, _PAGE_PRICE_COLUMNS)
    window = Window.partitionBy("model_id").orderBy(day)
    recent_prices = sort_array(
        collect_list(price).over(window.rowsBetween(1 - USUAL_PRICE_WINDOW_DAYS, 0))
    )
    daily_prices = closes.withColumns(
        {"previous": lag(price).over(window), "recent": recent_prices}
    )

    is_new_price = ~price.eqNullSafe(col("previous"))
    is_promoted = (list_price > price).eqNullSafe(True)
    nearest_page_price = when(
        (page_min > 0) & (page_min <= page_max),
        least(greatest(price, page_min), page_max),
    )

    def log_ratio(reference_price: Column) -> Column:
        return coalesce(log(reference_price / price), lit(0.0))

    return daily_prices.select(
        "model_id",
        day.alias("known_on"),
        lead(day).over(window).alias("next_seen_on"),
        price.alias("last_price"),
        log_ratio(expr("recent[int((size(recent) - 1) / 2)]")).alias("to_usual"),
        log_ratio(col("previous")).alias("to_previous"),
        log_ratio(when(is_promoted, list_price)).alias("to_list_price"),
        log_ratio(nearest_page_price).alias("to_page_range"),
        F.max(when(is_new_price, day)).over(window).alias("changed_on"),
        coalesce(
            F.max(when(~is_promoted, day)).over(window), F.min(day).over(window) - 1
        ).alias("ordinary_on"),
        count("*").over(window).alias("n_days"),
        avg(is_new_price.cast("int")).over(window).alias("change_share"),
    )


def add_features(captures: DataFrame) -> DataFrame:
    """Add the remaining ``FEATURES`` to captures already joined to an earlier daily variant snapshot."""
    return captures.withColumns(
        {
            "age_days": datediff(capture_date(), "known_on"),
            "days_at_price": datediff("known_on", "changed_on"),
            "days_promoted": datediff("known_on", "ordinary_on"),
            "day_of_week": weekday("captured_at"),
        }
    )


def training_rows(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Inner-join captures with a positive price to their previous snapshot and add features and ``log_move``.

    The label is clipped to the range of the last, usual and page prices plus a margin. Recovery from a mistyped
    last price is therefore learned in full, while typos and unexpected sales cannot bias regular estimates.
    """
    join_date = capture_date().alias("next_seen_on")
    priced = history.filter(col("price") > 0).select(
        "row_id", *CAPTURE_KEY, "price", join_date
    )
    expected = (lit(0.0), col("to_usual"), col("to_page_range"))
    margin = log(lit(_PREDICTABLE_CHANGE_LIMIT))
    log_move = log(col("price") / col("last_price"))
    label = least(
        greatest(log_move, least(*expected) - margin), greatest(*expected) + margin
    )
    return add_features(
        join_lookup(priced, snapshots, ["model_id", "next_seen_on"], "inner")
    ).withColumn("log_move", label)
