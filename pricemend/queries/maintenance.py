"""Incremental batch updates of stored tables from the capture feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemend.plans.maintenance import StoredHistory, StoredStatistics
from pricemend.queries.sql_parts import (
    ALL_CAPTURES_SQL,
    CAPTURE_KEY_SQL,
    ALL_CAPTURES_NEWEST_FIRST,
    PRICE_STDDEV_SQL,
)
from pricemend.schema import CAPTURE_COLUMNS, ENTITY_KEYS
from pricemend.sources import tables
from pricemend.sources.workspace import new_shared_path


def merge_feed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected captures into the stored history and return one row per capture key."""
    stored_history = StoredHistory(spark, new_shared_path(spark, "merged-history"))
    stored_history.create(tables.price_history(spark, data_dir))
    stored_history.merge(tables.capture_feed(spark, data_dir))
    return stored_history.read()


MERGE_FEED_INTO_HISTORY_SQL = f"""
SELECT {", ".join(CAPTURE_COLUMNS)}, id AS origin_id,
       CASE WHEN from_feed = 0 THEN 'kept'
            WHEN min(from_feed) OVER (PARTITION BY {CAPTURE_KEY_SQL}) = 0 THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM {ALL_CAPTURES_SQL}
QUALIFY row_number() OVER (PARTITION BY {CAPTURE_KEY_SQL} ORDER BY from_feed DESC, id DESC) = 1
"""


def refresh_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored entity statistics in daily increments without rescanning the history."""
    stored_stats = StoredStatistics(spark, new_shared_path(spark, "entity-statistics"))
    stored_stats.create(tables.price_history(spark, data_dir))
    stored_stats.catch_up(tables.capture_feed(spark, data_dir))
    return stored_stats.read()


REFRESH_ENTITY_STATS_SQL = " UNION ALL ".join(f"""
    SELECT '{level}' AS entity_level, {key} AS entity_id, count(*) AS price_count,
           avg(price) AS price_mean, {PRICE_STDDEV_SQL} AS price_std,
           min(price) AS price_min, max(price) AS price_max,
           first(price ORDER BY {ALL_CAPTURES_NEWEST_FIRST}) AS price_last
    FROM {ALL_CAPTURES_SQL} WHERE price IS NOT NULL AND {key} IS NOT NULL
    GROUP BY {key}""" for level, key in ENTITY_KEYS.items())
