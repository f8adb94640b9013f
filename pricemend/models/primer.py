"""Make MLlib's boosting apply shrinkage to every tree, so that training can resume from a previous fit.

MLlib gives its first tree weight 1, regardless of the learning rate. That tree would add all the noise in its
leaves to the model, and would do so again in each block of a resumed fit. To prevent this, a few synthetic
primer rows are placed below the bins of the real rows, in one group per tree level. Their labels are so large
that the first tree uses all its levels to separate them. It fits them exactly and leaves all real rows in a
single leaf.

The primer has about a trillionth of the weight of the real rows, so it does not affect later trees. However,
MLlib's minimum leaf size is a row count, so the one leaf per tree that holds the primer may have fewer real rows.
"""

from __future__ import annotations

import math

from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from pricemend.models.binning import FIRST_BIN, Binning
from pricemend.models.settings import TierSettings

_GROUP_WEIGHT_PER_ROW = 2.0**-40
# Even at that weight, splitting off a group has a higher gain than any split of real labels in [-100, 100].
_MIN_LABEL = 2.0**27
# MLlib finds split candidates in a sample, which misses a group with this many expected rows once in 10^13.
_EXPECTED_IN_SAMPLE = 30


def required_max_bins(binning: Binning, settings: TierSettings) -> int:
    """Return the ``maxBins`` that MLlib needs to keep all real and primer bins distinct."""
    return binning.last_bin + settings.max_depth + 1


def build_primer_rows(
    spark: SparkSession, binning: Binning, n_rows: int, settings: TierSettings
) -> DataFrame:
    """Build the primer rows (``key``, ``label``, ``weight``, ``bins``) for a fit on ``n_rows`` real rows."""
    n_features = len(binning.edges)
    depth = settings.max_depth
    # Encode the group in enough marker features that every node's feature subset includes one.
    n_markers = n_features - math.ceil(settings.feature_fraction * n_features) + 1
    min_rows_for_leaf = (2 * settings.min_leaf_rows + 40) / settings.row_fraction
    min_rows_for_sample = (
        _EXPECTED_IN_SAMPLE
        * n_rows
        / max(required_max_bins(binning, settings) ** 2, 10_000)
    )
    group_size = math.ceil(max(min_rows_for_leaf, min_rows_for_sample))
    # With this offset, a split halfway between the primer and any real bin is still below all real bins.
    level = f"int(id % {depth} + 1)"
    offset = -binning.last_bin
    marker_bins = f"array_repeat({offset} - {level}, {n_markers})"
    other_bins = f"array_repeat({offset}, {n_features - n_markers})"
    return spark.range(group_size * depth).selectExpr(
        "xxhash64('primer', id) AS key",
        f"pow(-2, {level}) * {_MIN_LABEL}D AS label",
        f"{_GROUP_WEIGHT_PER_ROW * n_rows / group_size!r}D AS weight",
        f"CAST(concat({marker_bins}, {other_bins}) AS ARRAY<SMALLINT>) AS bins",
    )


def compute_primer_shift(model: GBTRegressionModel, binning: Binning) -> float:
    """Return the constant that the first tree of ``model`` adds to all real rows: their mean residual."""
    first_tree = model.trees[0]
    n_features = len(binning.edges)
    first_bin_pred, last_bin_pred = (
        first_tree.predict(Vectors.dense([bin_id] * n_features))
        for bin_id in (FIRST_BIN, binning.last_bin)
    )
    if first_bin_pred != last_bin_pred:
        raise RuntimeError(
            "the first tree of a block split the real rows, which would void the learning rate"
        )
    return first_bin_pred
