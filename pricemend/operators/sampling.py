"""Deterministic exact-size sampling, and the holdout split built on it.

Rows are ranked by a seeded hash of ``row_id`` and the lowest hashes are selected. Samples are therefore
uniform and independent of prices, attributes, row order and partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, row_number, when, xxhash64

from pricemend.functions.times import EPOCH, get_capture_date

SEED = 42
ANCHORS_PER_DAY = 100
MAX_EARLY_STOP_ROWS = 10_000
ROWS_PER_EARLY_STOP_ROW = 5

_MIN_HASH = -(2**63)
_HASH_RANGE = 2**64 - 1


def _sampling_hash(salt: str, seed: int) -> Column:
    return xxhash64(lit(seed), lit(salt), "row_id")


def draw(
    df: DataFrame, n_rows: int, sample_size: int, salt: str, seed: int = SEED
) -> Column:
    """Return a predicate that selects exactly ``min(sample_size, n_rows)`` of the ``n_rows`` rows in ``df``.

    Only the highest sampled hash is needed as a threshold, so applying the predicate requires no join.
    """
    if sample_size <= 0 or sample_size >= n_rows:
        return lit(sample_size > 0)
    row_hash = _sampling_hash(salt, seed)
    hashes = df.select(row_hash.alias("lot"))
    n_candidates = 2 * sample_size + 100
    while True:
        # Hashes are uniform, so the sample falls below a low threshold and the other rows need no sorting.
        threshold = _MIN_HASH + _HASH_RANGE * min(n_candidates, n_rows) // n_rows
        sampled = (
            hashes.filter(col("lot") <= threshold).orderBy("lot").limit(sample_size)
        )
        n_sampled, max_sampled_hash = sampled.agg(count("*"), F.max("lot")).first()
        if n_sampled == sample_size or n_candidates >= n_rows:
            return row_hash <= max_sampled_hash
        n_candidates *= 4


def sample_per_day(
    df: DataFrame, sample_size: int = ANCHORS_PER_DAY, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` rows per ``capture_date``, or all if there are fewer, numbered by ``draw_no``."""
    window = Window.partitionBy("capture_date").orderBy(
        _sampling_hash("anchor", seed), "row_id"
    )
    return df.withColumn("draw_no", row_number().over(window)).filter(
        col("draw_no") <= sample_size
    )


@dataclass(frozen=True)
class Holdout:
    """A validation day, with the counts of priced rows on and before that day."""

    day: date
    n_validation: int
    n_training: int

    @property
    def n_early_stop(self) -> int:
        """The number of training rows reserved for early stopping."""
        return min(MAX_EARLY_STOP_ROWS, self.n_training // ROWS_PER_EARLY_STOP_ROW)

    def earlier_days(self, history: DataFrame) -> DataFrame:
        """Return all rows before the holdout day, including those with a null price."""
        return history.filter(get_capture_date(history) < self.day)

    def training_rows(self, history: DataFrame) -> DataFrame:
        """Return the priced rows before the holdout day."""
        return self.earlier_days(history).filter(isnotnull("price"))

    def whole_day(self, history: DataFrame) -> DataFrame:
        """Return all rows on the holdout day, including those with a null price."""
        return history.filter(get_capture_date(history) == self.day)

    def validation_rows(self, history: DataFrame) -> DataFrame:
        """Return the priced rows on the holdout day."""
        return self.whole_day(history).filter(isnotnull("price"))

    def draw_anchors(
        self, history: DataFrame, sample_size: int = ANCHORS_PER_DAY, seed: int = SEED
    ) -> Column:
        """Return a predicate that samples validation rows to simulate manually verified anchors."""
        return draw(
            self.validation_rows(history),
            self.n_validation,
            sample_size,
            "anchor",
            seed,
        )

    def draw_early_stop(self, history: DataFrame, seed: int = SEED) -> Column:
        """Return a predicate that samples the training rows reserved for early stopping."""
        training_df = self.training_rows(history)
        return draw(training_df, self.n_training, self.n_early_stop, "early stop", seed)


def latest_holdouts(history: DataFrame, n_days: int = 1) -> list[Holdout]:
    """Return holdouts for the latest ``n_days`` days that have a price, oldest first."""
    daily_counts = (
        history.filter(isnotnull("price")).groupBy(get_capture_date(history)).count()
    )
    holdouts, n_training = [], 0
    for day, n_priced in sorted(daily_counts.collect()):
        holdouts.append(Holdout(day, n_priced, n_training))
        n_training += n_priced
    return holdouts[-n_days:]


def last_holdout(history: DataFrame) -> Holdout:
    """Return the holdout for the latest day with a price, or a split with no rows if there are no prices."""
    (holdout,) = latest_holdouts(history) or [Holdout(EPOCH.date(), 0, 0)]
    return holdout


def empty_holdout(history: DataFrame) -> Holdout:
    """Return a split with no validation rows, for training on all priced days."""
    latest = last_holdout(history)
    return Holdout(
        latest.day + timedelta(days=1), 0, latest.n_training + latest.n_validation
    )


def assign_splits(history: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the priced rows with ``split``, ``is_anchor`` and ``is_early_stop``, holding out the last day."""
    holdout = last_holdout(history)
    is_validation = get_capture_date(history) == holdout.day
    return history.filter(isnotnull("price")).withColumns(
        {
            "split": when(is_validation, "validation").otherwise("training"),
            "is_anchor": is_validation & holdout.draw_anchors(history, seed=seed),
            "is_early_stop": ~is_validation & holdout.draw_early_stop(history, seed),
        }
    )
