"""State precomputed from a price history, so scoring does not need to read the history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricemend.operators import brands, cleaning, entity_stats
from pricemend.operators.attributes import get_latest_attributes
from pricemend.operators.cleaning import Caps
from pricemend.operators.skew import filter_by_keys
from pricemend.session import run_for_each
from pricemend.sources import files
from pricemend.sources.workspace import materialize, new_scratch_path

# Join keys for each table in the fitted state.
TABLE_KEYS = {
    "variant": ("model_id",),
    "item": ("item_id",),
    "shop": ("shop_id",),
    "category": ("cat_id",),
    "shop_category": ("shop_id", "cat_id"),
    "attributes": ("model_id",),
    "brands": ("brand_clean",),
}
STATISTICS_TABLES = ("variant", "item", "shop", "category", "shop_category")
# Tables required to featurize rows that have their own attributes.
OBSERVED_TABLES = (*STATISTICS_TABLES, "brands")

_DESCRIPTION_FILE = "state.json"


@dataclass(frozen=True)
class FittedState:
    """Entity statistics, latest attributes and brand vocabulary, plus the parameters used to compute them.

    ``listings`` holds the history's listing summaries. It is available after ``fit`` but is not saved.
    """

    tables: Mapping[str, DataFrame]
    origin: datetime | None
    rate_median: float | None
    caps: Caps | None
    listings: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        caps: Caps | None = None,
        names: Sequence[str] = tuple(TABLE_KEYS),
        state_dir: str | None = None,
        known_rate_median: float | None = None,
    ) -> FittedState:
        """Fit the named tables on a raw history, clipping prices if ``caps`` is provided.

        The state is written to ``state_dir``, a new directory that defaults to a scratch path. Pass the
        history's precomputed median response rate as ``known_rate_median`` to avoid extra scans.
        """
        cleaning.require_history_columns(history)
        spark = history.sparkSession
        state_dir = state_dir or new_scratch_path(spark)
        captures = cleaning.apply_caps(history, caps) if caps else history
        listings = materialize(entity_stats.summarize_listings(captures))
        origin = entity_stats.time_origin(listings)
        # Only the attributes table needs the median, so compute it lazily to avoid blocking the others.
        get_rate_median = cache(
            lambda: (
                cleaning.response_rate_median(history)
                if known_rate_median is None
                else known_rate_median
            )
        )
        builders = {
            "variant": lambda: entity_stats.variant_stats_with_momentum(
                captures, origin, listings
            ),
            "item": lambda: entity_stats.item_stats(captures, listings),
            "shop": lambda: entity_stats.shop_stats(listings),
            "category": lambda: entity_stats.category_stats(listings),
            "shop_category": lambda: entity_stats.shop_category_stats(listings),
            "attributes": lambda: get_latest_attributes(
                cleaning.apply_cleaning_rules(captures, get_rate_median())
            ),
            "brands": lambda: brands.fit_vocabulary(listings, weight="n_rows"),
        }

        def write_table(name: str) -> dict:
            table = builders[name]()
            table.write.parquet(f"{state_dir}/{name}")
            return table.schema.jsonValue()

        tables_to_build = [
            name for name in names if name != "brands" or "brand" in history.columns
        ]
        metadata = {
            "schemas": run_for_each(spark, tables_to_build, write_table),
            "origin": origin and origin.isoformat(),
            "rate_median": get_rate_median() if "attributes" in names else None,
            "caps": caps and asdict(caps),
        }
        files.create_json(spark, f"{state_dir}/{_DESCRIPTION_FILE}", metadata)
        return replace(cls.load(spark, state_dir), listings=listings)

    @classmethod
    def load(cls, spark: SparkSession, state_dir: str) -> FittedState:
        """Load the state that ``fit`` wrote to ``state_dir``."""
        metadata = files.read_json(spark, f"{state_dir}/{_DESCRIPTION_FILE}")
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{state_dir}/{name}"
            )
            for name, schema in metadata["schemas"].items()
        }
        origin = metadata["origin"] and datetime.fromisoformat(metadata["origin"])
        return cls(
            tables,
            origin,
            metadata["rate_median"],
            metadata["caps"] and Caps(**metadata["caps"]),
        )

    def restricted_to(self, batch_df: DataFrame) -> FittedState:
        """Return a copy with the largest tables filtered to the keys in ``batch_df``, which should be small."""
        filtered_tables = {
            name: filter_by_keys(self.tables[name], batch_df, TABLE_KEYS[name])
            for name in ("variant", "attributes", "item")
        }
        return replace(self, tables={**self.tables, **filtered_tables})

    def counting_from(self, df: DataFrame) -> FittedState:
        """Return a copy with the time origin set to the earliest capture timestamp in ``df``."""
        return replace(self, origin=entity_stats.time_origin(df))
