"""How much a tier relies on each feature: the error that it makes once that feature is shuffled among the rows.

Split counts favour features with many bins, and they also count splits that fit only noise. The error on rows
that the tier has not seen shows which inputs must not go wrong in an outage (Breiman, 2001). Features that say
much the same, such as a variant's median and last price, share their part.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from pricemend.models.tier import Tier
from pricemend.operators.reshape import union_all
from pricemend.operators.sampling import SEED

RING_ROWS = 10_000


def permutation_importance(
    tiers: Mapping[str, Tier],
    rows: DataFrame,
    label: str = "log_price",
    seed: int = SEED,
) -> DataFrame:
    """Per ``tier`` and ``feature``, the mean absolute error of the scores as they are and with the feature shuffled.

    Returns ``log_mae``, ``shuffled_log_mae``, their difference ``error_increase`` and its ``reliance_rank``,
    from 1 and by name on a tie. ``rows`` has a unique ``row_id``, the features and ``label``; unlabelled ones
    take no part, and without any there is no result. Partitioning does not change the shuffle.
    """
    labelled = rows.filter(isnotnull(label))
    n_rings = labelled.count() // RING_ROWS + 1
    errors = union_all(
        _compute_permutation_errors(tier, labelled, label, n_rings, seed).withColumn(
            "tier", lit(name)
        )
        for name, tier in tiers.items()
    )
    of_tier = Window.partitionBy("tier")
    error = col("shuffled_log_mae")
    compared = errors.withColumn(
        "log_mae", F.max(when(isnull("feature"), error)).over(of_tier)
    )
    increase = error - col("log_mae")
    return compared.filter(isnotnull("feature")).select(
        "tier",
        "feature",
        col("log_mae").cast("double"),
        error.cast("double"),
        increase.cast("double").alias("error_increase"),
        row_number()
        .over(of_tier.orderBy(increase.desc(), "feature"))
        .alias("reliance_rank"),
    )


def _compute_permutation_errors(
    tier: Tier, rows: DataFrame, label: str, n_rings: int, seed: int
) -> DataFrame:
    """The error for each shuffled ``feature``, and for a null one, the error with none shuffled.

    The rows are dealt into random rings, in which each takes the feature of the next. So they move once for all
    features, and the altered copies of a row are scored and summed where they are made.
    """
    draw = xxhash64(lit(seed), "row_id")
    n_features = len(tier.features)
    ring = Window.partitionBy(pmod(draw, lit(n_rings))).orderBy(draw, "row_id")
    own = rows.select(
        "row_id", col(label).alias("label"), tier.inputs(rows).alias("own")
    )
    paired = own.withColumn(
        "other", coalesce(lead("own").over(ring), first("own").over(ring))
    )
    copies = paired.select(
        "*", posexplode(lit([*tier.features, None])).alias("slot", "feature")
    )
    altered = expr(
        f"concat(slice(own, 1, slot), slice(other, slot + 1, 1), slice(own, slot + 2, {n_features}))"
    )
    # Decimals add up alike in any order, so the features that change no score tie exactly.
    error = F.abs(col("score") - col("label")).cast("decimal(18, 12)")
    return (
        tier.score_inputs(copies, altered, "score")
        .groupBy("feature")
        .agg(avg(error).alias("shuffled_log_mae"))
    )
