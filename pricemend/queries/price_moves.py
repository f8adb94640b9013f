"""Price time-series queries: anomalies, constant-price intervals, daily series, promotions and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemend.operators import cleaning, daily, outliers, price_moves
from pricemend.queries.features import DISCOUNT_DEPTH_SQL
from pricemend.queries.sql_parts import CAPTURE_DATE_SQL, NEWEST_FIRST
from pricemend.sources import tables
from pricemend.sources.published import Table
from pricemend.sources.workspace import new_shared_path


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices above 3x or below 1/3 of their variant's median, such as typos, placeholders or flash sales."""
    return outliers.price_anomalies(tables.price_history(spark, data_dir))


PRICE_ANOMALIES_SQL = """
SELECT row_id, model_id, captured_at, price, usual AS model_price_median, price / usual AS price_ratio,
       CASE WHEN price > usual THEN 'high' ELSE 'low' END AS direction,
       CASE WHEN promotion_id > 0 THEN 1 ELSE 0 END AS has_promotion
FROM price_history JOIN (
    SELECT model_id, median(price) AS usual FROM price_history
    GROUP BY model_id HAVING count(price) >= 5
) USING (model_id)
WHERE usual > 0 AND (price > 3 * usual OR price < usual / 3)
"""


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price-change history, with one row per constant-price interval (spell)."""
    table = Table(spark, new_shared_path(spark, "price-spells"))
    table.replace(price_moves.price_spells(tables.price_history(spark, data_dir)))
    return table.read()


PRICE_SPELLS_SQL = """
WITH captures AS (
    SELECT model_id, captured_at, first(price ORDER BY row_id DESC) AS price
    FROM price_history WHERE price IS NOT NULL GROUP BY model_id, captured_at
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY captured_at)
              - row_number() OVER (PARTITION BY model_id, price ORDER BY captured_at) AS island
    FROM captures
), spells AS (
    SELECT model_id, price, min(captured_at) AS valid_from, max(captured_at) AS last_seen_at,
           count(*) AS n_captures
    FROM islands GROUP BY model_id, price, island
)
SELECT model_id, row_number() OVER w AS spell_no, price, lag(price) OVER w AS previous_price,
       valid_from, last_seen_at, lead(valid_from) OVER w AS valid_to, n_captures
FROM spells WINDOW w AS (PARTITION BY model_id ORDER BY valid_from)
"""


def daily_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date-partitioned table with one price per variant and day, forward-filling missing days."""
    table = Table(spark, new_shared_path(spark, "price-panel"), "capture_date")
    table.replace(daily.build_price_panel(tables.price_history(spark, data_dir)))
    return table.read()


DAILY_PRICE_PANEL_SQL = f"""
WITH closes AS (
    SELECT model_id, {CAPTURE_DATE_SQL} AS day, first(price ORDER BY {NEWEST_FIRST}) AS price, count(*) AS n
    FROM price_history WHERE price IS NOT NULL GROUP BY model_id, day
), calendar AS (
    SELECT model_id,
           CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS capture_date
    FROM closes GROUP BY model_id
)
SELECT calendar.model_id, capture_date, price,
       CASE WHEN day = capture_date THEN n ELSE 0 END AS n_captures,
       CAST(capture_date - day AS INTEGER) AS age_days
FROM calendar ASOF JOIN closes ON calendar.model_id = closes.model_id AND capture_date >= day
"""


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index per category from matched variants, showing the shifts anchors must detect."""
    return daily.compute_category_index(tables.price_history(spark, data_dir))


CATEGORY_PRICE_INDEX_SQL = f"""
WITH closes AS (
    SELECT model_id, {CAPTURE_DATE_SQL} AS day, price, cat_id FROM price_history WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY model_id, day ORDER BY {NEWEST_FIRST}) = 1
), ratios AS (
    SELECT later.cat_id, later.day AS capture_date, count(*) AS n_pairs,
           median(later.price / earlier.price) AS daily_ratio
    FROM closes later JOIN closes earlier
      ON later.model_id = earlier.model_id AND later.day = earlier.day + 1
    WHERE later.cat_id IS NOT NULL
    GROUP BY later.cat_id, later.day HAVING count(*) >= 2
)
SELECT *, 100 * product(daily_ratio) OVER (PARTITION BY cat_id ORDER BY capture_date) AS price_index
FROM ratios
"""


def promotion_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's list-price discount with its actual discount from the last non-promotional price."""
    return price_moves.promotion_effect(tables.price_history(spark, data_dir))


PROMOTION_PRICE_EFFECT_SQL = f"""
WITH promoted AS (SELECT * FROM price_history WHERE price > 0 AND promotion_id > 0),
ordinary AS (
    SELECT model_id AS variant, captured_at AS seen_at, first(price ORDER BY row_id DESC) AS baseline
    FROM price_history WHERE price > 0 AND coalesce(promotion_id, 0) <= 0
    GROUP BY model_id, captured_at
)
SELECT shop_id, promotion_id, min(captured_at) AS first_seen_at, max(captured_at) AS last_seen_at,
       count(*) AS n_rows, count(DISTINCT model_id) AS n_variants,
       avg({DISCOUNT_DEPTH_SQL}) AS mean_discount_depth, count(baseline) AS n_compared,
       median(1 - price / baseline) AS median_real_discount
FROM promoted ASOF LEFT JOIN ordinary ON model_id = variant AND captured_at > seen_at
GROUP BY shop_id, promotion_id
"""


def detect_shop_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of two or more days with no prices from a shop and estimate the missed captures."""
    return daily.find_shop_outages(tables.price_history(spark, data_dir))


DETECT_SHOP_OUTAGES_SQL = f"""
WITH seen AS (
    SELECT shop_id, {CAPTURE_DATE_SQL} AS day, count(*) AS n, count(DISTINCT model_id) AS n_variants
    FROM price_history WHERE price IS NOT NULL GROUP BY shop_id, day
)
SELECT last_seen.shop_id, last_seen.day + 1 AS first_date, back.day - 1 AS last_date,
       CAST(back.day - last_seen.day - 1 AS INTEGER) AS n_days,
       last_seen.n_variants AS n_variants_before,
       n_days * (SELECT sum(n) / count(*) FROM seen WHERE shop_id = last_seen.shop_id)
           AS expected_captures
FROM seen last_seen ASOF JOIN seen back ON last_seen.shop_id = back.shop_id AND last_seen.day < back.day
WHERE back.day - last_seen.day > 2
"""


def interpolate_after_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each missing price from the nearest earlier and later prices once the crawler recovers."""
    outage = tables.outage_rows(spark, data_dir)
    feed = tables.capture_feed(spark, data_dir).withColumnRenamed(
        "message_id", "row_id"
    )
    sources = [tables.price_history(spark, data_dir), outage, feed]
    return price_moves.interpolate_gap_prices(
        cleaning.extract_outage_gaps(outage), sources
    )


INTERPOLATE_AFTER_RECOVERY_SQL = """
WITH known AS (
    SELECT model_id, captured_at, first(price ORDER BY trust DESC, row_id DESC) AS price
    FROM (
        SELECT model_id, captured_at, price, 1 AS trust, row_id FROM price_history
        UNION ALL SELECT model_id, captured_at, price, 2, row_id FROM outage_rows
        UNION ALL SELECT model_id, captured_at, price, 3, message_id FROM capture_feed
    )
    WHERE price > 0 GROUP BY model_id, captured_at
), gap AS (SELECT * FROM outage_rows WHERE price IS NULL)
SELECT gap.row_id, b.captured_at AS before_at, b.price AS before_price,
       a.captured_at AS after_at, a.price AS after_price,
       CASE WHEN b.price IS NULL AND a.price IS NULL THEN 'unknown'
            WHEN a.price IS NULL THEN 'before_only' WHEN b.price IS NULL THEN 'after_only'
            ELSE 'interpolated' END AS method,
       coalesce(b.price + (a.price - b.price) * ((epoch_us(gap.captured_at) - epoch_us(before_at))
                                                 / (epoch_us(after_at) - epoch_us(before_at))),
                b.price, a.price) AS estimated_price
FROM gap
ASOF LEFT JOIN known b ON gap.model_id = b.model_id AND gap.captured_at >= b.captured_at
ASOF LEFT JOIN known a ON gap.model_id = a.model_id AND gap.captured_at < a.captured_at
"""
