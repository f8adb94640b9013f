"""Streaming queries that replay a stored table in batches, restarting the job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemend.operators.cleaning import response_rate_median
from pricemend.operators.last_price import LastPrices
from pricemend.operators.outliers import UsualPrices
from pricemend.queries.calibration import TIER_PREDICTIONS_SQL
from pricemend.queries.exports import parsed_lines_sql
from pricemend.queries.preparation import cleaned_sql
from pricemend.queries.reconstruction import RECONSTRUCT_FROM_LAST_PRICE_SQL
from pricemend.queries.sql_parts import (
    ALL_CAPTURES_SQL,
    CAPTURE_DATE_SQL,
    DISTINCT_MESSAGES_SQL,
    ALL_CAPTURES_NEWEST_FIRST,
    format_each,
    error_metrics_sql,
    last_non_null_sql,
    price_anomalies_sql,
)
from pricemend.queries.training import load_or_train_forecaster
from pricemend.schema import (
    ATTRIBUTE_COLUMNS,
    CAPTURE_ROW_SCHEMA,
    FEED_SCHEMA,
    SCORE_LOG_SCHEMA,
)
from pricemend.sources import tables
from pricemend.sources.workspace import new_shared_path
from pricemend.streaming.base import StreamJob
from pricemend.streaming.ingest import CaptureIngest, ExportIngest
from pricemend.streaming.monitors import CaptureHealthMonitor, ErrorMonitor, PriceAlerts
from pricemend.streaming.outage import GapScoring, LiveReconstruction
from pricemend.streaming.replay import replay, replay_exports
from pricemend.streaming.variants import LatestAttributes, PriceChanges


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, tables.capture_feed(job.spark, data_dir), FEED_SCHEMA, "sent_at")


def _replay_outage(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job, tables.outage_rows(job.spark, data_dir), CAPTURE_ROW_SCHEMA, "captured_at"
    )


def stream_ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new history export once and record per-file statistics in a ledger."""
    job = ExportIngest(
        spark,
        new_shared_path(spark, "export-ingest"),
        new_shared_path(spark, "export-inbox"),
    )
    return replay_exports(job, tables.history_csv(spark, data_dir)).drop("file_name")


EXPORT_LEDGER_SQL = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE verdict = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE verdict NOT IN ('skipped', 'accepted')) AS n_rejected,
       count(*) FILTER (WHERE verdict = 'accepted') AS n_accepted,
       count(price) FILTER (WHERE verdict = 'accepted') AS n_priced,
       min(captured_at) FILTER (WHERE verdict = 'accepted') AS first_captured_at,
       max(captured_at) FILTER (WHERE verdict = 'accepted') AS last_captured_at
FROM {parsed_lines_sql("history_csv")}
GROUP BY file_id
"""


def stream_ingest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the live feed and append each message exactly once, quarantining invalid prices."""
    rate_median = response_rate_median(tables.price_history(spark, data_dir))
    return _replay_feed(
        CaptureIngest(spark, new_shared_path(spark, "capture-ingest"), rate_median),
        data_dir,
    )


CLEAN_MESSAGES_SQL = (
    f"{cleaned_sql(DISTINCT_MESSAGES_SQL, median_of='price_history')} WHERE price >= 0"
)


def stream_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each variant's last known price and attributes for use during an outage."""
    job = LatestAttributes(spark, new_shared_path(spark, "latest-attributes"))
    job.seed(tables.price_history(spark, data_dir))
    return _replay_feed(job, data_dir)


LATEST_VALUES_SQL = f"""
SELECT model_id, max(captured_at) AS last_captured_at,
       {format_each(last_non_null_sql("{0}", ALL_CAPTURES_NEWEST_FIRST) + " AS {0}", ("price", *ATTRIBUTE_COLUMNS))}
FROM {ALL_CAPTURES_SQL}
GROUP BY model_id
"""


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly feed health: data gaps, missing prices, late messages and duplicates."""
    return _replay_feed(
        CaptureHealthMonitor(spark, new_shared_path(spark, "capture-health")), data_dir
    )


HOURLY_HEALTH_SQL = """
SELECT *, date_diff('hour', lag(hour_start) OVER (ORDER BY hour_start), hour_start) - 1
          AS silent_hours_before
FROM (
    SELECT date_trunc('hour', captured_at) AS hour_start, count(*) AS n_deliveries,
           count(DISTINCT message_id) AS n_messages,
           count(DISTINCT message_id) FILTER (WHERE price IS NULL) AS n_missing_price,
           count(DISTINCT message_id) FILTER (WHERE sent_at > captured_at + INTERVAL 1 HOUR) AS n_late,
           count(DISTINCT shop_id) AS n_shops
    FROM capture_feed GROUP BY hour_start
)
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming price that is an outlier against its variant or item history."""
    baseline = UsualPrices.fit(tables.price_history(spark, data_dir))
    return _replay_feed(
        PriceAlerts(spark, new_shared_path(spark, "price-alerts"), baseline), data_dir
    )


PRICE_ALERTS_SQL = f"""
SELECT message_id, model_id, captured_at, price, usual_price, basis, direction
FROM ({price_anomalies_sql(DISTINCT_MESSAGES_SQL)})
"""


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track price changes per variant, accounting for late-arriving and corrected captures."""
    return _replay_feed(
        PriceChanges(spark, new_shared_path(spark, "price-changes")), data_dir
    )


PRICE_CHANGES_SQL = """
WITH valid AS (
    SELECT * FROM capture_feed
    QUALIFY row_number() OVER (PARTITION BY model_id, captured_at ORDER BY message_id DESC) = 1
)
SELECT model_id, captured_at, message_id, price, lag(captured_at) OVER w AS previous_at,
       lag(price) OVER w AS previous_price,
       100 * ((price - previous_price) / previous_price) AS change_pct
FROM valid WHERE price > 0
WINDOW w AS (PARTITION BY model_id ORDER BY captured_at)
QUALIFY price <> previous_price
"""


def stream_reconstruct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices during an outage, updating each day's estimates as its anchors arrive."""
    last_prices = LastPrices.fit(tables.price_history(spark, data_dir))
    job = LiveReconstruction(spark, new_shared_path(spark, "live-prices"), last_prices)
    prices = _replay_outage(job, data_dir)
    return prices.select(
        "row_id", "capture_date", "was_filled", "factor_level", "price"
    )


SETTLED_PRICES_SQL = f"""
SELECT row_id, {CAPTURE_DATE_SQL} AS capture_date, factor_level IS NOT NULL AS was_filled, factor_level, price
FROM ({RECONSTRUCT_FROM_LAST_PRICE_SQL})
"""


def stream_score_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming rows with missing prices using the saved product tier and its fitted state."""
    job = GapScoring(
        spark,
        new_shared_path(spark, "gap-scores"),
        load_or_train_forecaster(spark, data_dir),
    )
    return _replay_outage(job, data_dir)


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update error metrics and bias per tier, day and category as scored captures arrive."""
    job = ErrorMonitor(spark, new_shared_path(spark, "error-monitor"))
    return replay(
        job, tables.score_log(spark, data_dir), SCORE_LOG_SCHEMA, "captured_at"
    )


DAILY_CATEGORY_ERRORS_SQL = f"""
SELECT * EXCLUDE (median_ae) FROM (
    SELECT capture_date, cat_id, tier, count(*) AS n_rows, avg(price - raw_price) AS bias,
           {error_metrics_sql("raw_price")}
    FROM {TIER_PREDICTIONS_SQL} WHERE price IS NOT NULL AND cat_id IS NOT NULL
    GROUP BY capture_date, cat_id, tier
)
"""
