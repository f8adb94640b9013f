"""Queries for anchor calibration of logged scores and for planning anchor collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from pricemend.functions.times import capture_date
from pricemend.operators import anchors, calibration
from pricemend.operators.calibration import PER_DAY_AND_TIER
from pricemend.operators.joint_factors import fit_joint_factors
from pricemend.operators.last_price import LastPrices
from pricemend.plans.score_log import calibrate_tiers
from pricemend.queries.sql_parts import (
    CAPTURE_DATE_SQL,
    error_metrics_sql,
    last_non_null_sql,
    price_from_score_sql,
    round_to_bigint_sql,
    price_anomalies_sql,
)
from pricemend.schema import TIERS
from pricemend.sources import tables
from pricemend.sources.workspace import materialize

TIER_PREDICTIONS_SQL = f"""(
    SELECT *, {CAPTURE_DATE_SQL} AS capture_date, {price_from_score_sql("score")} AS raw_price,
           CASE WHEN is_anchor AND price IS NOT NULL THEN
               CASE WHEN raw_price > 0 THEN price / raw_price ELSE 1 END END AS ratio
    FROM (
        SELECT *, 'global' AS tier, global_score AS score FROM score_log
        UNION ALL SELECT *, 'product', product_score FROM score_log
    )
    WHERE score IS NOT NULL
)"""

# (level name, grouping key within the scope, minimum anchor count)
_LEVELS = (
    ("variant", "model_id", 1),
    ("item", "item_id", 1),
    ("shop", "shop_id", 1),
    ("category", "cat_id", 2),
    ("global", "CAST(0 AS BIGINT)", 1),
)


def calibrated_sql(relation: str, scope: str, frame_exclusion: str = "") -> str:
    """Build SQL that calibrates ``relation``, treating rows with a non-null ``ratio`` as anchors."""

    def build_fallback_case(template: str, default: str) -> str:
        branches = []
        for level, key, min_anchors in _LEVELS:
            frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            window = f"OVER (PARTITION BY {scope}, {key} {frame} {frame_exclusion})"
            result = template.format(level=level, group=window)
            branches.append(
                f"WHEN {key} IS NOT NULL AND count(ratio) {window} >= {min_anchors} THEN {result}"
            )
        return f"CASE {' '.join(branches)} ELSE {default} END"

    level = build_fallback_case("'{level}'", "'none'")
    return f"""(
        SELECT *, greatest(raw_price * factor, 0) AS calibrated_price
        FROM (
            SELECT *, {level} AS factor_level,
                   {build_fallback_case("count(ratio) {group}", "0")} AS n_used,
                   {build_fallback_case("median(ratio) {group}", "1")} AS factor
            FROM {relation}
        )
    )"""


CALIBRATED_TIERS_SQL = calibrated_sql(TIER_PREDICTIONS_SQL, "capture_date, tier")


def _product_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.unpivot_tier_predictions(
        tables.score_log(spark, data_dir), ["product"]
    )


def calibration_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median ratio of actual to predicted anchor price per day and tier, at all five levels."""
    anchor_rows = calibration.filter_anchors(tables.score_log(spark, data_dir))
    return calibration.fit_factors(
        calibration.unpivot_tier_predictions(anchor_rows), PER_DAY_AND_TIER
    )


CALIBRATION_FACTORS_SQL = " UNION ALL ".join(
    f"""
    SELECT capture_date, tier, '{level}' AS factor_level, {key} AS entity_id,
           count(*) AS n_anchors, median(ratio) AS factor
    FROM {TIER_PREDICTIONS_SQL} WHERE ratio IS NOT NULL AND {key} IS NOT NULL
    GROUP BY capture_date, tier, entity_id HAVING count(*) >= {min_anchors}"""
    for level, key, min_anchors in _LEVELS
)


def apply_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate both tiers' predictions with the most specific factor available for the same day."""
    return calibrate_tiers(tables.score_log(spark, data_dir)).select(
        "score_id",
        "tier",
        "capture_date",
        "raw_price",
        "factor_level",
        "factor",
        "calibrated_price",
    )


APPLY_CALIBRATION_SQL = f"""
SELECT score_id, tier, capture_date, raw_price, factor_level, factor, calibrated_price
FROM {CALIBRATED_TIERS_SQL}
"""


def bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the global tier's predictions by the mean error of each day's anchors."""
    predictions = calibration.unpivot_tier_predictions(
        tables.score_log(spark, data_dir), ["global"]
    )
    corrected = calibration.correct_bias(predictions)
    return corrected.select(
        "score_id", "capture_date", "raw_price", "bias", "corrected_price"
    )


BIAS_CORRECTION_SQL = f"""
SELECT score_id, capture_date, raw_price,
       coalesce(avg(CASE WHEN is_anchor THEN price - (exp(score) - 1) END)
                OVER (PARTITION BY capture_date), 0) AS bias,
       greatest(raw_price + bias, 0) AS corrected_price
FROM {TIER_PREDICTIONS_SQL} WHERE tier = 'global'
"""


def calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the global anchor ratio and the number of entities with a factor at each level, per day and tier."""
    days = tables.score_log(spark, data_dir).select(capture_date()).distinct()
    scopes = days.withColumn("tier", explode(lit(list(TIERS))))
    return calibration.summarize_factors(calibration_factors(spark, data_dir), scopes)


CALIBRATION_SUMMARY_SQL = f"""
SELECT capture_date, tier, count(ratio) AS n_anchors, median(ratio) AS global_ratio,
       count(DISTINCT model_id) AS n_variants, count(DISTINCT item_id) AS n_items,
       count(DISTINCT shop_id) AS n_shops,
       count(DISTINCT cat_id) FILTER (WHERE n_in_category >= 2) AS n_categories
FROM (SELECT DISTINCT {CAPTURE_DATE_SQL} AS capture_date, unnest(['global', 'product']) AS tier FROM score_log)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY capture_date, tier, cat_id) AS n_in_category
    FROM {TIER_PREDICTIONS_SQL} WHERE ratio IS NOT NULL
) USING (capture_date, tier)
GROUP BY capture_date, tier
"""


def anchor_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-out calibration on each day's anchors to estimate accuracy and detect data entry errors."""
    return anchors.calibrate_leave_one_out(_product_predictions(spark, data_dir))


_PRODUCT_ANCHORS = f"(SELECT * FROM {TIER_PREDICTIONS_SQL} WHERE tier = 'product' AND ratio IS NOT NULL)"
ANCHOR_LEAVE_ONE_OUT_SQL = f"""
SELECT score_id, capture_date, price, raw_price, ratio, factor_level, n_used AS n_others, factor,
       calibrated_price AS held_out_price
FROM {calibrated_sql(_PRODUCT_ANCHORS, "capture_date", "EXCLUDE CURRENT ROW")}
"""


def anchor_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by number of anchors per day, to help choose a daily lookup budget."""
    return anchors.compute_budget_curve(_product_predictions(spark, data_dir))


_WITHIN_BUDGETS = f"""(
    SELECT * REPLACE (CASE WHEN arrival <= budget THEN ratio END AS ratio)
    FROM (
        SELECT *, unnest([0, 5, 10, 25, 50, 100]) AS budget
        FROM (
            SELECT *, count(ratio) OVER (PARTITION BY capture_date ORDER BY captured_at, score_id)
                      AS arrival
            FROM {TIER_PREDICTIONS_SQL} WHERE tier = 'product'
        )
    )
)"""
ANCHOR_BUDGET_CURVE_SQL = f"""
SELECT budget, count(ratio) AS n_anchors, count(price - unseen) AS n_rows, {error_metrics_sql("unseen")}
FROM (SELECT unnest([0, 5, 10, 25, 50, 100]) AS budget)
LEFT JOIN (
    SELECT *, CASE WHEN is_anchor IS NOT TRUE THEN calibrated_price END AS unseen
    FROM {calibrated_sql(_WITHIN_BUDGETS, "budget, capture_date")}
) USING (budget)
GROUP BY budget
"""


def joint_shop_category_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each day's anchor ratios into multiplicative global, category and shop factors."""
    return fit_joint_factors(_product_predictions(spark, data_dir))


_POLISH_SWEEPS = ", ".join(f"""sweep_{iteration + 1} AS (
        SELECT * REPLACE (median(r - g - c) OVER (PARTITION BY capture_date, shop_id) AS s)
        FROM (
            SELECT * REPLACE (median(r - g - s) OVER (PARTITION BY capture_date, cat_id) AS c)
            FROM sweep_{iteration}
        )
    )""" for iteration in range(10))
JOINT_SHOP_CATEGORY_FACTORS_SQL = f"""
WITH sweep_0 AS (
    SELECT capture_date, cat_id, shop_id, ln(ratio) AS r,
           median(ln(ratio)) OVER (PARTITION BY capture_date) AS g, 0 AS c, 0 AS s
    FROM {_PRODUCT_ANCHORS} WHERE cat_id IS NOT NULL AND price > 0 AND score > 0
), {_POLISH_SWEEPS}
SELECT capture_date, factor_level, entity_id, count(*) AS n_anchors, exp(max(effect)) AS factor
FROM (
    SELECT capture_date, unnest(['global', 'category', 'shop']) AS factor_level,
           unnest([0, cat_id, shop_id]) AS entity_id, unnest([g, c, s]) AS effect
    FROM sweep_10
)
GROUP BY capture_date, factor_level, entity_id
"""


def outage_anchor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit coverage before scoring: count each day's anchors, gaps, and gaps per available calibration level."""
    return anchors.summarize_coverage(
        tables.outage_rows(spark, data_dir), tables.price_history(spark, data_dir)
    )


# Calibrated outage rows, using the last known price as the raw prediction.
CALIBRATED_LAST_PRICES_SQL = calibrated_sql(
    f"""(
    SELECT row_id, captured_at, shop_id, item_id, model_id, price, {CAPTURE_DATE_SQL} AS capture_date, is_seen,
           CASE WHEN price IS NULL THEN last_cat_id ELSE due.cat_id END AS cat_id,
           coalesce(variant_price, item_price, overall_price) AS raw_price,
           CASE WHEN price IS NOT NULL THEN
               CASE WHEN raw_price > 0 THEN price / raw_price ELSE 1 END END AS ratio
    FROM (SELECT *, (SELECT median(price) FROM price_history) AS overall_price FROM outage_rows) due
    LEFT JOIN (
        SELECT model_id, true AS is_seen, {last_non_null_sql("price")} AS variant_price,
               {last_non_null_sql("cat_id")} AS last_cat_id
        FROM price_history GROUP BY model_id
    ) USING (model_id)
    LEFT JOIN (
        SELECT item_id, {last_non_null_sql("price")} AS item_price FROM price_history GROUP BY item_id
    ) USING (item_id)
    )""",
    "capture_date",
)
_GAPS_PER_LEVEL = ", ".join(
    f"count(*) FILTER (WHERE price IS NULL AND factor_level = '{level}') AS n_{level}"
    for level in ("variant", "item", "shop", "category", "global", "none")
)
OUTAGE_ANCHOR_COVERAGE_SQL = f"""
SELECT capture_date, count(price) AS n_anchors, count(*) - count(price) AS n_gaps, {_GAPS_PER_LEVEL},
       count(*) FILTER (WHERE price IS NULL AND is_seen IS NULL) AS n_unseen
FROM {CALIBRATED_LAST_PRICES_SQL}
GROUP BY capture_date
"""


def suspect_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outage anchors to recheck for data entry errors, with the number of gaps each would affect."""
    return anchors.find_suspect_anchors(
        tables.outage_rows(spark, data_dir), tables.price_history(spark, data_dir)
    )


_SAME_GROUP_CONDITION = """gap.capture_date = member.capture_date AND CASE gap.factor_level
    WHEN 'variant' THEN gap.model_id = member.model_id WHEN 'item' THEN gap.item_id = member.item_id
    WHEN 'shop' THEN gap.shop_id = member.shop_id WHEN 'category' THEN gap.cat_id = member.cat_id
    ELSE true END"""
SUSPECT_ANCHORS_SQL = f"""
WITH outage AS {CALIBRATED_LAST_PRICES_SQL}, suspect AS ({price_anomalies_sql("outage")}),
swayed AS (
    SELECT member.row_id
    FROM outage gap JOIN outage member ON {_SAME_GROUP_CONDITION}
    WHERE gap.price IS NULL AND member.price IS NOT NULL
    QUALIFY avg(CAST(member.row_id IN (SELECT row_id FROM suspect) AS INTEGER))
            OVER (PARTITION BY gap.row_id) >= 0.5
)
SELECT row_id, capture_date, model_id, price, usual_price, basis, direction,
       (SELECT count(*) FROM swayed WHERE swayed.row_id = suspect.row_id) AS n_gaps_swayed
FROM suspect
"""


def gap_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 80% prediction intervals for gaps filled from last prices, using leave-one-out anchor errors."""
    last_prices = LastPrices.fit(tables.price_history(spark, data_dir))
    return anchors.compute_price_intervals(
        materialize(last_prices.predict(tables.outage_rows(spark, data_dir)))
    )


_LAST_PRICE_ANCHORS = """(
    SELECT * EXCLUDE (factor_level, n_used, factor, calibrated_price) FROM outage WHERE price IS NOT NULL
)"""
GAP_PRICE_INTERVALS_SQL = f"""
WITH outage AS {CALIBRATED_LAST_PRICES_SQL},
held_out AS {calibrated_sql(_LAST_PRICE_ANCHORS, "capture_date", "EXCLUDE CURRENT ROW")},
ranges AS (
    SELECT factor_level, count(*) AS n, list(greatest(miss, 0) ORDER BY miss) AS misses,
           nullif((n + 1) // 10, 0) AS k
    FROM (
        SELECT factor_level, price / calibrated_price AS miss
        FROM held_out WHERE factor_level <> 'none' AND calibrated_price > 0
        UNION ALL SELECT 'none', price / raw_price FROM held_out WHERE raw_price > 0
    )
    GROUP BY factor_level
)
SELECT row_id, factor_level, coalesce(n, 0) AS n_anchors, {round_to_bigint_sql("calibrated_price")} AS price,
       {round_to_bigint_sql("calibrated_price * misses[k]")} AS lower_price,
       {round_to_bigint_sql("calibrated_price * misses[-k]")} AS upper_price
FROM outage LEFT JOIN ranges USING (factor_level) WHERE outage.price IS NULL
"""


def plan_anchor_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 100 prices to look up per outage day, from the shops with the most gaps and no anchor."""
    return anchors.plan_collection(tables.outage_rows(spark, data_dir))


PLAN_ANCHOR_COLLECTION_SQL = f"""
WITH unanchored AS (
    SELECT {CAPTURE_DATE_SQL} AS capture_date, shop_id, item_id, model_id, count(*) OVER shop AS n_shop_gaps
    FROM outage_rows
    WINDOW shop AS (PARTITION BY {CAPTURE_DATE_SQL}, shop_id)
    QUALIFY count(price) OVER shop = 0
), most_missed AS (
    SELECT capture_date, shop_id, item_id, model_id, n_shop_gaps, count(*) AS n_variant_gaps
    FROM unanchored
    GROUP BY capture_date, shop_id, item_id, model_id, n_shop_gaps
    QUALIFY row_number() OVER (
        PARTITION BY capture_date, shop_id ORDER BY n_variant_gaps DESC, model_id, item_id) = 1
)
SELECT capture_date,
       CAST(row_number() OVER (PARTITION BY capture_date ORDER BY n_shop_gaps DESC, shop_id)
            AS INTEGER) AS pick_no,
       shop_id, item_id, model_id, n_shop_gaps, n_variant_gaps
FROM most_missed
QUALIFY pick_no <= 100
"""
