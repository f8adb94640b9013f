"""Column names and types shared by all jobs.

A shop sells items and an item has variants. ``model_id`` names a variant, never a learned model;
the learned models are called tiers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# What the crawler records with each capture, and the type of each column.
CAPTURE_TYPES = {
    "captured_at": "timestamp_ntz",
    "shop_id": "bigint",
    "item_id": "bigint",
    "model_id": "bigint",
    "price": "bigint",
    "price_before_discount": "bigint",
    "promotion_id": "bigint",
    "cat_id": "bigint",
    "raw_discount": "double",
    "show_discount": "double",
    "stock": "bigint",
    "normal_stock": "bigint",
    "brand": "string",
    "is_free_shipping": "string",
    "is_pre_order": "string",
    "item_price_min": "bigint",
    "item_price_max": "bigint",
    "review_rating": "double",
    "total_rating_count": "bigint",
    "cmt_count": "bigint",
    "shop_rating": "double",
    "shop_response_rate": "double",
    "shop_follower_count": "bigint",
    "is_official_shop": "string",
    "is_verified": "string",
    "is_preferred_plus_seller": "string",
}

# Columns whose header in a CSV export differs from their name in a table.
EXPORT_NAMES = {
    "captured_at": "capturedAt",
    "shop_id": "shopId",
    "item_id": "itemId",
    "model_id": "modelId",
    "price_before_discount": "priceBeforeDiscount",
    "promotion_id": "promotionId",
}

CAPTURE_COLUMNS = tuple(CAPTURE_TYPES)
CAPTURE_KEY = ("captured_at", "shop_id", "item_id", "model_id")
SPARSE_COLUMNS = ("stock", "normal_stock")
FLAG_COLUMNS = tuple(name for name in CAPTURE_COLUMNS if name.startswith("is_"))
ATTRIBUTE_COLUMNS = tuple(
    name
    for name in CAPTURE_COLUMNS
    if name not in (*CAPTURE_KEY, "price", *SPARSE_COLUMNS)
)

# The levels of the marketplace and their key columns, most specific first.
ENTITY_KEYS = {
    "variant": "model_id",
    "item": "item_id",
    "shop": "shop_id",
    "category": "cat_id",
}

TIERS = ("global", "product")


def to_ddl(types: Mapping[str, str]) -> str:
    """A schema string for columns given as name to type."""
    return ", ".join(f"{name} {kind}" for name, kind in types.items())


CAPTURE_ROW_SCHEMA = f"row_id bigint, {to_ddl(CAPTURE_TYPES)}"
FEED_SCHEMA = f"message_id bigint, sent_at timestamp_ntz, {to_ddl(CAPTURE_TYPES)}"
SCORE_LOG_SCHEMA = (
    "score_id bigint, captured_at timestamp_ntz, shop_id bigint, item_id bigint, model_id bigint, "
    "cat_id bigint, price bigint, is_anchor boolean, global_score double, product_score double"
)


class MissingColumnsError(ValueError):
    """An input lacks columns that a job cannot do without."""


def require_columns(rows: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Fail before any work starts, naming every column of ``names`` that ``rows`` lacks."""
    available = set(rows.columns)
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{purpose} needs the missing columns: {', '.join(missing)}"
        )


def get_existing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Those of ``names`` that ``rows`` has, in the order given."""
    available = set(rows.columns)
    return [name for name in names if name in available]
