"""Plan and audit the collection of anchors, the prices that are looked up manually."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from pricemend.functions.aggregates import latest_non_null
from pricemend.functions.prices import floor_at_zero, round_price
from pricemend.functions.times import capture_date
from pricemend.operators import calibration
from pricemend.operators.calibration import FACTOR_LEVELS, NO_LEVEL
from pricemend.operators.cleaning import add_capture_date
from pricemend.operators.metrics import summarize_errors
from pricemend.operators.outliers import UsualPrices
from pricemend.operators.quantiles import group_values_at
from pricemend.operators.reshape import union_all
from pricemend.operators.sampling import ANCHORS_PER_DAY
from pricemend.operators.skew import join_lookup
from pricemend.sources.workspace import materialize_small, create_local_df, materialize

BUDGETS = (0, 5, 10, 25, 50, 100)
INTERVAL_PERCENT = 80

_GROUP_KEYS = ("capture_date", "factor_level", "entity_id")


def summarize_coverage(outage: DataFrame, history: DataFrame) -> DataFrame:
    """Count each day's anchors, gaps (missing prices), gaps per calibration level and gaps of unseen variants."""
    level = col("factor_level")
    gaps = _gaps_with_level(outage, history).select("capture_date", level, "is_seen")
    combined_df = union_all(
        [gaps, outage.filter(isnotnull("price")).select(capture_date())]
    )
    return combined_df.groupBy("capture_date").agg(
        count_if(level.isNull()).alias("n_anchors"),
        F.count(level).alias("n_gaps"),
        *(
            count_if(level == name).alias(f"n_{name}")
            for name in (*FACTOR_LEVELS, NO_LEVEL)
        ),
        count_if(level.isNotNull() & isnull("is_seen")).alias("n_unseen"),
    )


def find_suspect_anchors(outage: DataFrame, history: DataFrame) -> DataFrame:
    """Return the anchors that are outliers against the price history, with the number of gaps each affects.

    The median is robust to a minority of incorrect anchors, so an anchor only affects gaps whose
    factor comes from a group that contains it and in which at least half the anchors are suspect.
    """
    anchors = add_capture_date(outage.filter(isnotnull("price")))
    suspect_anchors = materialize(UsualPrices.fit(history).alerts(anchors))
    suspects_by_level = calibration.explode_factor_levels(suspect_anchors)

    def count_by_group(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*_GROUP_KEYS).agg(F.count("*").alias(count_col))

    gaps = _gaps_with_level(outage, history).withColumnRenamed("factor_level", "chosen")
    affected_groups = (
        count_by_group(
            calibration.explode_factor_levels(gaps).filter(
                col("factor_level") == col("chosen")
            ),
            "n_gaps",
        )
        .join(count_by_group(suspects_by_level, "n_suspect"), list(_GROUP_KEYS))
        .join(
            count_by_group(calibration.explode_factor_levels(anchors), "n_anchors"),
            list(_GROUP_KEYS),
        )
        .filter(2 * col("n_suspect") >= col("n_anchors"))
    )
    anchor_cols = [
        "row_id",
        "capture_date",
        "model_id",
        "price",
        "usual_price",
        "basis",
        "direction",
    ]
    n_affected = coalesce(F.sum("n_gaps"), lit(0)).alias("n_gaps_swayed")
    return (
        join_lookup(suspects_by_level, affected_groups, _GROUP_KEYS)
        .groupBy(*anchor_cols)
        .agg(n_affected)
    )


def _gaps_with_level(outage: DataFrame, history: DataFrame) -> DataFrame:
    """Return the gaps with their variant's latest ``cat_id``, ``is_seen`` and the ``factor_level`` they would use."""
    variants = history.groupBy("model_id").agg(
        latest_non_null("cat_id").alias("cat_id"), lit(True).alias("is_seen")
    )
    dated_df = add_capture_date(outage)
    anchor_counts = (
        calibration.explode_factor_levels(dated_df.filter(isnotnull("price")))
        .groupBy(*_GROUP_KEYS)
        .count()
    )
    eligible_groups = anchor_counts.filter(calibration.has_enough_anchors(col("count")))
    return calibration.attach_factor(
        join_lookup(
            dated_df.filter(isnull("price")).drop("cat_id"), variants, ["model_id"]
        ),
        materialize(eligible_groups.withColumn("factor", lit(1.0))),
    )


def plan_collection(outage: DataFrame, per_day: int = ANCHORS_PER_DAY) -> DataFrame:
    """Select each day's next lookups: rank shops without anchors by gap count and take each one's variant with most gaps."""
    variants = (
        add_capture_date(outage)
        .groupBy("capture_date", "shop_id", "item_id", "model_id")
        .agg(
            count_if(isnull("price")).alias("n_gaps"),
            F.count("price").alias("n_anchors"),
        )
    )
    variant_sort_key = struct(-col("n_gaps"), "model_id", "item_id", "n_gaps")
    shops = variants.groupBy("capture_date", "shop_id").agg(
        F.sum("n_gaps").alias("n_shop_gaps"),
        F.sum("n_anchors").alias("n_anchors"),
        F.min(variant_sort_key).alias("pick"),
    )
    rank_window = Window.partitionBy("capture_date").orderBy(
        desc("n_shop_gaps"), "shop_id"
    )
    ranked_df = shops.filter(col("n_anchors") == 0).select(
        "capture_date",
        row_number().over(rank_window).alias("pick_no"),
        "shop_id",
        "pick.item_id",
        "pick.model_id",
        "n_shop_gaps",
        col("pick.n_gaps").alias("n_variant_gaps"),
    )
    return ranked_df.filter(col("pick_no") <= per_day)


def calibrate_leave_one_out(
    predictions: DataFrame, row_key: str = "score_id"
) -> DataFrame:
    """Calibrate each anchor using the other anchors from the same day, producing ``held_out_price``.

    No pairwise self-join is needed. Removing one value from a sorted group shifts the later values by
    one position, so the leave-one-out median can be derived from the group's few middle values.
    """

    def get_middle_positions(count: Column) -> list[Column]:
        lower = floor((count - 2) / 2)
        upper = floor((count - 1) / 2)
        return [lower, lower + 1, upper, upper + 1]

    def get_leave_one_out_value(index: int) -> Column:
        value = col("picks")[index]
        next_value = col("picks")[index + 1]
        return when(col("ratio") > value, value).otherwise(next_value)

    anchors_by_level = calibration.explode_factor_levels(
        calibration.add_anchor_ratios(calibration.filter_anchors(predictions))
    )
    middle_values = group_values_at(
        anchors_by_level, _GROUP_KEYS, "ratio", get_middle_positions
    )

    n_others = col("n_values") - 1
    candidate = struct(
        array_position(lit(list(FACTOR_LEVELS)), col("factor_level")),
        "factor_level",
        n_others.alias("n_others"),
        ((get_leave_one_out_value(0) + get_leave_one_out_value(2)) / 2).alias("factor"),
    )
    anchor_cols = [row_key, "capture_date", "price", "raw_price", "ratio"]
    best_factors = (
        join_lookup(anchors_by_level, middle_values, _GROUP_KEYS)
        .groupBy(*anchor_cols)
        .agg(
            F.min(when(calibration.has_enough_anchors(n_others), candidate)).alias(
                "best"
            )
        )
    )
    factor = coalesce("best.factor", lit(1.0))
    return best_factors.select(
        *anchor_cols,
        coalesce("best.factor_level", lit(NO_LEVEL)).alias("factor_level"),
        coalesce("best.n_others", lit(0)).alias("n_others"),
        factor.alias("factor"),
        floor_at_zero(col("raw_price") * factor).alias("held_out_price"),
    )


def compute_price_intervals(
    predictions: DataFrame, percent: int = INTERVAL_PERCENT
) -> DataFrame:
    """Return each gap's calibrated price with a prediction interval whose target coverage is ``percent``.

    Uses conformal prediction. Leave-one-out calibration of the anchors gives the distribution of
    actual-to-predicted ratios at each level, and without calibration. A gap's bounds come from the
    central quantiles for its level, and are null if that level has too few anchors.
    """

    def get_bound_positions(count: Column) -> list[Column]:
        tail_size = floor((count + 1) * (100 - percent) / 200)
        return [tail_size - 1, count - tail_size]

    def compute_error_ratios(
        anchors: DataFrame, level: Column, prediction_col: str
    ) -> DataFrame:
        ratio = (col("price") / col(prediction_col)).alias("miss")
        return anchors.filter(col(prediction_col) > 0).select(
            level.alias("factor_level"), ratio
        )

    held_out_df = materialize(calibrate_leave_one_out(predictions, "row_id"))
    error_ratios = compute_error_ratios(
        held_out_df.filter(col("n_others") > 0), col("factor_level"), "held_out_price"
    ).union(compute_error_ratios(held_out_df, lit(NO_LEVEL), "raw_price"))
    ratio_bounds = materialize_small(
        group_values_at(error_ratios, ["factor_level"], "miss", get_bound_positions)
    )
    gaps = calibration.calibrate(predictions).filter(~col("is_anchor"))
    price = col("calibrated_price")
    return join_lookup(gaps, ratio_bounds, ["factor_level"]).select(
        "row_id",
        "factor_level",
        coalesce("n_values", lit(0)).alias("n_anchors"),
        round_price(price).alias("price"),
        round_price(floor_at_zero(price * col("picks")[0])).alias("lower_price"),
        round_price(floor_at_zero(price * col("picks")[1])).alias("upper_price"),
    )


def compute_budget_curve(
    predictions: DataFrame, budgets: Sequence[int] = BUDGETS, row_key: str = "score_id"
) -> DataFrame:
    """Compute the errors on non-anchor rows when calibrating with only each day's first ``budget`` anchors."""
    arrival_window = Window.partitionBy("capture_date").orderBy("captured_at", row_key)
    exploded_budgets = explode(lit(list(budgets)))
    anchors_in_budget = materialize(
        calibration.filter_anchors(predictions)
        .withColumn("arrival", row_number().over(arrival_window))
        .filter(col("arrival") <= max(budgets))
        .withColumn("budget", exploded_budgets)
        .filter(col("arrival") <= col("budget"))
    )
    scope = ("budget", "capture_date")
    calibrated_df = calibration.apply_factors(
        calibration.filter_holdout_rows(predictions).withColumn(
            "budget", exploded_budgets
        ),
        materialize(calibration.fit_factors(anchors_in_budget, scope)),
        scope,
    )
    return (
        create_local_df(
            predictions.sparkSession, [(budget,) for budget in budgets], "budget int"
        )
        .join(
            anchors_in_budget.groupBy("budget").agg(F.count("*").alias("n_anchors")),
            "budget",
            "left",
        )
        .join(
            summarize_errors(calibrated_df, ["budget"], "calibrated_price"),
            "budget",
            "left",
        )
        .fillna(0, ["n_anchors", "n_rows"])
    )
