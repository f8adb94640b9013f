"""Hyperparameters and presets for the two model tiers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from pricemend.operators.sampling import SEED

PRESET_SETTING = "spark.pricemend.preset"


@dataclass(frozen=True)
class TierSettings:
    """Boosting hyperparameters for one tier. A tree has at most ``2 ** max_depth`` leaves.

    With ``learns_unseen``, the tier is also trained on copies of some rows with their history masked. Training
    stops ``patience`` rounds after the lowest ``stopping_loss``, which is ``absolute`` or ``squared``.
    If ``tree_budget`` is reached while that loss is still falling, it is extended up to ``renew_up_to`` trees.
    Progress is checkpointed at least every ``block_trees`` rounds.
    """

    tree_budget: int
    max_depth: int
    learning_rate: float
    min_leaf_rows: int
    patience: int
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    seed: int = SEED
    learns_unseen: bool = False
    stopping_loss: str = "absolute"
    block_trees: int = 100
    renew_up_to: int = 0


# Settings keyed by tier name.
Preset = Mapping[str, TierSettings]

# Production sizes: a marketplace-wide fallback tier, and a larger product-level tier with a lower learning rate.
FULL: Preset = {
    "global": TierSettings(
        tree_budget=2000,
        max_depth=7,
        learning_rate=0.05,
        min_leaf_rows=20,
        patience=100,
        learns_unseen=True,
    ),
    "product": TierSettings(
        tree_budget=3000,
        max_depth=8,
        learning_rate=0.03,
        min_leaf_rows=10,
        patience=150,
    ),
}

# Higher learning rates and half-size trees. Training continues while ten more rounds still reduce the error by 1%.
STANDARD: Preset = {
    "global": replace(
        FULL["global"], tree_budget=40, renew_up_to=2000, max_depth=6, learning_rate=0.4
    ),
    "product": replace(
        FULL["product"],
        tree_budget=40,
        renew_up_to=3000,
        max_depth=7,
        learning_rate=0.3,
    ),
}

# For initial exploration and for smoke-testing a new installation.
QUICK: Preset = {
    name: replace(settings, tree_budget=10, renew_up_to=0, learning_rate=0.5)
    for name, settings in STANDARD.items()
}

PRESETS = {"full": FULL, "standard": STANDARD, "quick": QUICK}


def get_session_preset(spark: SparkSession) -> Preset:
    """Return the preset configured by ``spark.pricemend.preset``, defaulting to ``standard``."""
    name = spark.conf.get(PRESET_SETTING, "standard")
    if name not in PRESETS:
        raise ValueError(
            f"{PRESET_SETTING} is {name!r}; choose one of {', '.join(PRESETS)}"
        )
    return PRESETS[name]
