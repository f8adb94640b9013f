"""Price changes between consecutive captures of each variant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from pricemend.functions.prices import discount_depth, has_promotion
from pricemend.functions.times import seconds_between, timestamp_ntz_literal
from pricemend.operators.entity_stats import time_origin
from pricemend.operators.incremental import valid_messages
from pricemend.operators.quantiles import aggregate_with_medians
from pricemend.operators.reshape import union_all
from pricemend.operators.skew import join_lookup
from pricemend.operators.timeline import (
    Scanner,
    scan_variant_timelines,
    count_before,
    next_capture,
    previous_capture,
)
from pricemend.schema import CAPTURE_KEY
from pricemend.sources.workspace import materialize

_VARIANT_TIME_KEY = ("model_id", "captured_at")


def price_spells(history: DataFrame) -> DataFrame:
    """Return one row per price spell: a run of consecutive captures of a variant at the same price."""

    def build_spells(priced: DataFrame, scan: Scanner) -> DataFrame:
        captures = priced.groupBy(*_VARIANT_TIME_KEY).agg(
            max_by("price", "row_id").alias("price")
        )
        is_spell_start = ~col("price").eqNullSafe(col("before.price"))
        scanned = scan(
            scan(captures, before=previous_capture("price")),
            opened=count_before(is_spell_start),
        )
        spell_no = coalesce(
            col("opened") + is_spell_start.cast("bigint"), lit(1)
        ).alias("spell_no")
        spells = scanned.groupBy("model_id", spell_no, "price").agg(
            F.max(when(is_spell_start, col("before.price"))).alias("previous_price"),
            F.min("captured_at").alias("captured_at"),
            F.max("captured_at").alias("last_seen_at"),
            count("*").alias("n_captures"),
        )
        return scan(spells, successor=next_capture())

    return scan_variant_timelines(
        history.filter(isnotnull("price")), build_spells
    ).select(
        "model_id",
        "spell_no",
        "price",
        "previous_price",
        col("captured_at").alias("valid_from"),
        "last_seen_at",
        col("successor.captured_at").alias("valid_to"),
        "n_captures",
    )


def price_changes(messages: DataFrame) -> DataFrame:
    """Return the captures whose price differs from the variant's previous capture.

    Deduplication keeps the highest ``message_id`` per variant and timestamp, even if it retracts the price.
    """

    def add_previous_price(timeline: DataFrame, scan: Scanner) -> DataFrame:
        captures = timeline.groupBy(*_VARIANT_TIME_KEY).agg(
            F.max("message_id").alias("message_id"),
            max_by("price", "message_id").alias("price"),
        )
        return scan(captures.filter(col("price") > 0), before=previous_capture("price"))

    price = col("price")
    previous_price = col("before.price")
    return (
        scan_variant_timelines(messages, add_previous_price)
        .filter(price != previous_price)
        .select(
            *_VARIANT_TIME_KEY,
            "message_id",
            "price",
            col("before.captured_at").alias("previous_at"),
            previous_price.alias("previous_price"),
            (100.0 * (price - previous_price) / previous_price).alias("change_pct"),
        )
    )


def promotion_effect(history: DataFrame) -> DataFrame:
    """Compare each promotion's advertised discount with the actual discount from the last regular price."""
    priced = history.filter(col("price") > 0)
    is_promoted = has_promotion(col("promotion_id")) == 1

    def find_baselines(timeline: DataFrame, scan: Scanner) -> DataFrame:
        captures = timeline.groupBy(*_VARIANT_TIME_KEY).agg(
            max_by("price", when(~is_promoted, col("row_id"))).alias("ordinary"),
            bool_or(is_promoted).alias("is_wanted"),
        )
        scanned = scan(
            captures, before=previous_capture("ordinary", where=isnotnull("ordinary"))
        )
        return scanned.filter("is_wanted").select(
            *_VARIANT_TIME_KEY, col("before.ordinary").alias("baseline")
        )

    promoted = join_lookup(
        priced.filter(is_promoted),
        scan_variant_timelines(priced, find_baselines),
        _VARIANT_TIME_KEY,
    ).select(
        "shop_id",
        "promotion_id",
        *_VARIANT_TIME_KEY,
        discount_depth(col("price"), col("price_before_discount")).alias("advertised"),
        (1 - col("price") / col("baseline")).alias("real"),
    )
    return aggregate_with_medians(
        materialize(promoted),
        ["shop_id", "promotion_id"],
        {"median_real_discount": "real"},
        F.min("captured_at").alias("first_seen_at"),
        F.max("captured_at").alias("last_seen_at"),
        count("*").alias("n_rows"),
        count_distinct("model_id").alias("n_variants"),
        avg("advertised").alias("mean_discount_depth"),
        count("real").alias("n_compared"),
    )


def interpolate_gap_prices(gaps: DataFrame, sources: Sequence[DataFrame]) -> DataFrame:
    """Interpolate each gap from its variant's nearest positive prices before and after it.

    ``sources`` are capture tables in ascending priority order. Prices with the same timestamp are
    deduplicated by source priority, then by ``row_id``.
    """
    priorities = [lit(index).alias("trust") for index in range(len(sources))]
    known_prices = union_all(
        source.filter(col("price") > 0).select(
            *_VARIANT_TIME_KEY,
            struct("captured_at", priority, "row_id", "price").alias("known"),
        )
        for source, priority in zip(sources, priorities)
    )
    # Before the first gap, only each variant's last price matters, so most of the history
    # is aggregated map-side before the shuffle.
    captured_at = col("captured_at")
    time_key = when(
        captured_at >= timestamp_ntz_literal(time_origin(gaps)), captured_at
    ).alias("moment")

    def find_neighbours(timeline: DataFrame, scan: Scanner) -> DataFrame:
        captures = timeline.groupBy("model_id", time_key).agg(
            F.max(captured_at).alias("captured_at"),
            F.max("known").getField("price").alias("price"),
            bool_or(isnull("known")).alias("is_wanted"),
        )
        has_price = isnotnull("price")
        scanned = scan(
            captures,
            earlier=previous_capture("price", where=has_price),
            after=next_capture("price", where=has_price),
        )
        before = when(has_price, struct(captured_at, "price")).otherwise(col("earlier"))
        return scanned.filter("is_wanted").select(
            *_VARIANT_TIME_KEY, before.alias("before"), "after"
        )

    neighbours = scan_variant_timelines(
        union_all([known_prices, gaps.select(*_VARIANT_TIME_KEY)]), find_neighbours
    )
    return _interpolate_linear(
        join_lookup(
            gaps.select("row_id", *_VARIANT_TIME_KEY), neighbours, _VARIANT_TIME_KEY
        )
    )


def find_next_prices(gaps: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each gap's ``row_id`` with its variant's next valid, positive price (``later_at``, ``later_price``)."""
    messages = valid_messages(feed.select("message_id", *CAPTURE_KEY, "price"))
    captures = materialize(messages.withColumnRenamed("message_id", "row_id"))
    return interpolate_gap_prices(gaps, [captures]).selectExpr(
        "row_id", "after_at AS later_at", "after_price AS later_price"
    )


def _interpolate_linear(gaps: DataFrame) -> DataFrame:
    before_at = col("before.captured_at")
    after_at = col("after.captured_at")
    before_price = col("before.price")
    after_price = col("after.price")
    weight = seconds_between(before_at, col("captured_at")) / seconds_between(
        before_at, after_at
    )
    method = (
        when(before_price.isNotNull() & after_price.isNotNull(), "interpolated")
        .when(before_price.isNotNull(), "before_only")
        .when(after_price.isNotNull(), "after_only")
        .otherwise("unknown")
    )
    return gaps.select(
        "row_id",
        before_at.alias("before_at"),
        before_price.alias("before_price"),
        after_at.alias("after_at"),
        after_price.alias("after_price"),
        method.alias("method"),
        coalesce(
            before_price + (after_price - before_price) * weight,
            before_price,
            after_price,
        ).alias("estimated_price"),
    )
