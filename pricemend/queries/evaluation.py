"""Error metrics for logged predictions, overall and by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemend.operators import calibration, diagnostics, metrics
from pricemend.plans import score_log
from pricemend.queries.calibration import CALIBRATED_TIERS_SQL, TIER_PREDICTIONS_SQL
from pricemend.queries.sql_parts import (
    CAPTURE_DATE_SQL,
    NEWEST_FIRST,
    error_metrics_sql,
    round_to_bigint_sql,
)
from pricemend.sources import tables
from pricemend.sources.workspace import new_shared_path


def _priced_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log, filtering out unpriced rows at the scan since they cannot be anchors or be evaluated."""
    return tables.score_log(spark, data_dir).filter("price IS NOT NULL")


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily MAE, RMSE, MAPE and median absolute error for each uncalibrated tier."""
    predictions = calibration.unpivot_tier_predictions(_priced_scores(spark, data_dir))
    return metrics.summarize_errors(predictions, ["capture_date", "tier"], "raw_price")


ERROR_METRICS_SQL = f"""
SELECT capture_date, tier, count(*) AS n_rows, {error_metrics_sql("raw_price")}
FROM {TIER_PREDICTIONS_SQL} WHERE price IS NOT NULL
GROUP BY capture_date, tier
"""


def compare_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both tiers' errors before and after anchor calibration, saving the rounded metrics as CSV."""
    scored = _priced_scores(spark, data_dir)
    return score_log.publish_comparison(scored, new_shared_path(spark, "comparison"))


COMPARE_APPROACHES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{title} ({correction})' AS approach, {round_to_bigint_sql("mae")} AS mae, {round_to_bigint_sql("rmse")} AS rmse,
           round_even(mape_pct, 2) AS mape_pct, {round_to_bigint_sql("median_ae")} AS median_ae
    FROM (SELECT {error_metrics_sql(prediction_col)} FROM {CALIBRATED_TIERS_SQL} WHERE tier = '{tier}')"""
    for tier, title in (("global", "Tier 1 — Global"), ("product", "Tier 2 — Product"))
    for prediction_col, correction in (
        ("raw_price", "no calibration"),
        ("calibrated_price", "calibrated"),
    )
)


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibrated product tier's error metrics per category, ordered by descending MAE."""
    predictions = calibration.unpivot_tier_predictions(
        _priced_scores(spark, data_dir), ["product"]
    )
    return metrics.category_errors(calibration.calibrate(predictions))


CATEGORY_METRICS_SQL = f"""
SELECT cat_id, count(*) AS n_rows, {error_metrics_sql("calibrated_price")}
FROM {CALIBRATED_TIERS_SQL} WHERE tier = 'product' AND price IS NOT NULL AND cat_id IS NOT NULL
GROUP BY cat_id
ORDER BY mae DESC
"""


def error_by_calibration_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and calibrated errors at each calibration level, excluding anchor rows."""
    return diagnostics.error_by_level(
        score_log.calibrate_tiers(_priced_scores(spark, data_dir))
    )


ERROR_BY_CALIBRATION_LEVEL_SQL = f"""
SELECT tier, factor_level, count(*) AS n_rows,
       avg(abs(price - raw_price)) AS raw_mae, median(abs(price - raw_price)) AS raw_median_ae,
       avg(abs(price - calibrated_price)) AS calibrated_mae,
       median(abs(price - calibrated_price)) AS calibrated_median_ae
FROM {CALIBRATED_TIERS_SQL} WHERE price IS NOT NULL AND is_anchor IS NOT TRUE
GROUP BY tier, factor_level
"""


def error_by_history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tier errors on variants with no, sparse and sufficient history, to validate the cold-start threshold."""
    history = tables.price_history(spark, data_dir)
    return diagnostics.error_by_depth(_priced_scores(spark, data_dir), history)


ERROR_BY_HISTORY_DEPTH_SQL = f"""
SELECT CASE WHEN n_before = 0 THEN 'unseen' WHEN n_before < 5 THEN 'thin' ELSE 'known' END AS depth,
       tier, count(*) AS n_rows, {error_metrics_sql("raw_price")}
FROM (
    SELECT *, (SELECT count(h.price) FROM price_history h
               WHERE h.model_id = p.model_id AND h.captured_at < p.captured_at) AS n_before
    FROM {TIER_PREDICTIONS_SQL} p
    WHERE price IS NOT NULL AND global_score IS NOT NULL AND product_score IS NOT NULL
)
GROUP BY depth, tier
"""


def last_price_error_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward-fill error by the last price's age in days, to show how quickly prices go stale."""
    return diagnostics.last_price_error_by_age(tables.price_history(spark, data_dir))


LAST_PRICE_ERROR_BY_AGE_SQL = f"""
WITH priced AS (SELECT *, {CAPTURE_DATE_SQL} AS day FROM price_history WHERE price IS NOT NULL),
closes AS (
    SELECT model_id, day, first(price ORDER BY {NEWEST_FIRST}) AS predicted
    FROM priced GROUP BY model_id, day
)
SELECT CAST(priced.day - closes.day AS INTEGER) AS age_days, count(*) AS n_rows,
       count(*) FILTER (WHERE price = predicted) AS n_unchanged, {error_metrics_sql("predicted")}
FROM priced ASOF JOIN closes ON priced.model_id = closes.model_id AND priced.day > closes.day
GROUP BY age_days
"""
