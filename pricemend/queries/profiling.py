"""Data profiling and data quality reports for captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from pricemend.operators import profiling
from pricemend.operators.incremental import distinct_messages
from pricemend.queries.sql_parts import (
    CAPTURE_DATE_SQL,
    CAPTURE_KEY_SQL,
    DISTINCT_MESSAGES_SQL,
    NEWEST_FIRST,
    format_each,
)
from pricemend.schema import CAPTURE_COLUMNS
from pricemend.sources import tables


def history_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's date range, number of distinct capture dates and row count."""
    return profiling.profile_dates(tables.price_history(spark, data_dir))


HISTORY_DATE_PROFILE_SQL = f"""
SELECT min({CAPTURE_DATE_SQL}) AS min_date, max({CAPTURE_DATE_SQL}) AS max_date,
       count(DISTINCT {CAPTURE_DATE_SQL}) AS n_unique_dates, count(*) AS total_rows
FROM price_history
"""


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, prices, variants, shops and hours per calendar day to identify days with low coverage."""
    return profiling.daily_coverage(tables.price_history(spark, data_dir))


DAILY_COVERAGE_SQL = f"""
WITH captures AS (
    SELECT *, {CAPTURE_DATE_SQL} AS capture_date, min({CAPTURE_DATE_SQL}) OVER (PARTITION BY model_id) AS first_date
    FROM price_history
), calendar AS (
    SELECT CAST(unnest(generate_series(min(capture_date), max(capture_date), INTERVAL 1 DAY))
                AS DATE) AS capture_date
    FROM captures
)
SELECT capture_date, count(row_id) AS n_rows, count(price) AS n_priced,
       count(DISTINCT model_id) AS n_variants, count(DISTINCT shop_id) AS n_shops,
       count(DISTINCT model_id) FILTER (WHERE first_date = capture_date) AS n_new_variants,
       CAST(count(DISTINCT hour(captured_at)) AS INTEGER) AS n_hours
FROM calendar LEFT JOIN captures USING (capture_date)
GROUP BY capture_date
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per column in history, anchors and gaps to identify usable columns."""
    outage = tables.outage_rows(spark, data_dir)
    frames = {
        "history": tables.price_history(spark, data_dir),
        "anchors": outage.filter(isnotnull("price")),
        "gaps": outage.filter(isnull("price")),
    }
    return profiling.profile_columns(frames)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{frame}' AS frame, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
           (count(*) - count({column})) / nullif(count(*), 0) AS null_share
    FROM {relation}"""
    for frame, relation in {
        "history": "price_history",
        "anchors": "outage_rows WHERE price IS NOT NULL",
        "gaps": "outage_rows WHERE price IS NULL",
    }.items()
    for column in CAPTURE_COLUMNS
)


def repeated_capture_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate capture keys, whether their prices conflict, and which row deduplication keeps."""
    return profiling.find_duplicate_keys(tables.price_history(spark, data_dir))


REPEATED_CAPTURE_KEYS_SQL = f"""
SELECT {CAPTURE_KEY_SQL}, count(*) AS n_rows, count(DISTINCT price) AS n_prices,
       min(price) AS min_price, max(price) AS max_price,
       max(row_id) AS kept_row_id, first(price ORDER BY row_id DESC) AS kept_price
FROM price_history
GROUP BY {CAPTURE_KEY_SQL}
HAVING count(*) > 1
"""


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants mapped to multiple items or categories, and items mapped to multiple shops."""
    return profiling.find_hierarchy_conflicts(tables.price_history(spark, data_dir))


HIERARCHY_CONFLICTS_SQL = f"""
WITH links AS (
    SELECT 'variant_item' AS rule, model_id AS entity_id, item_id AS parent, captured_at, row_id
    FROM price_history
    UNION ALL
    SELECT 'variant_category', model_id, cat_id, captured_at, row_id
    FROM price_history WHERE cat_id IS NOT NULL
    UNION ALL
    SELECT 'item_shop', item_id, shop_id, captured_at, row_id FROM price_history
), marked AS (
    SELECT *, first_value(parent) OVER (PARTITION BY rule, entity_id ORDER BY {NEWEST_FIRST})
              AS latest_parent_id
    FROM links
)
SELECT rule, entity_id, count(DISTINCT parent) AS n_parents, latest_parent_id, count(*) AS n_rows,
       count(*) FILTER (WHERE parent <> latest_parent_id) AS n_other_rows
FROM marked
GROUP BY rule, entity_id, latest_parent_id
HAVING count(DISTINCT parent) > 1
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's main feature distributions with historical deciles to indicate when to retrain."""
    feed = tables.capture_feed(spark, data_dir).select(
        "message_id", *profiling.DRIFT_FEATURES
    )
    return profiling.feature_drift(
        tables.price_history(spark, data_dir), distinct_messages(feed)
    )


_DRIFT_VALUES = format_each(
    "SELECT '{0}' AS feature, true AS in_history, CAST({0} AS DOUBLE) AS value FROM price_history"
    " UNION ALL SELECT '{0}', false, CAST({0} AS DOUBLE) FROM " + DISTINCT_MESSAGES_SQL,
    profiling.DRIFT_FEATURES,
    " UNION ALL ",
)
FEATURE_DRIFT_SQL = f"""
WITH cells AS ({_DRIFT_VALUES}),
ranked AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM cells WHERE in_history AND value IS NOT NULL
), edges AS (
    SELECT feature, value AS edge FROM ranked JOIN range(1, 10) tenths(j) ON place = (j * n + 9) // 10
), binned AS (
    SELECT feature, in_history,
           CASE WHEN value IS NULL THEN -1
                ELSE (SELECT count(*) FROM edges WHERE edges.feature = cells.feature AND edge < value)
           END AS bin
    FROM cells
)
SELECT feature, CAST(bin AS INTEGER) AS bin_no,
       count(*) FILTER (WHERE in_history) AS n_history,
       count(*) FILTER (WHERE NOT in_history) AS n_feed,
       n_history / (SELECT nullif(count(*), 0) FROM price_history) AS history_share,
       n_feed / (SELECT nullif(count(*), 0) FROM {DISTINCT_MESSAGES_SQL}) AS feed_share
FROM binned
GROUP BY feature, bin
"""
