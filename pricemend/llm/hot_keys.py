"""Join rows to their group counts when the join key may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

# About 30 MB of hashed keys with a few numeric columns each.
MAX_BROADCAST_KEYS = 300_000


def skew_aware_join(
    df: DataFrame, groups: DataFrame, key: str, count: str
) -> DataFrame:
    """Inner-join ``df`` with the staged ``groups``, whose ``count`` column holds the row count per ``key``.

    A key is hot if it accounts for more than ``1 / MAX_BROADCAST_KEYS`` of all rows, so there are fewer than
    ``MAX_BROADCAST_KEYS`` hot keys. These use a broadcast join, and only rows with low-frequency keys are shuffled.
    """
    n_groups, n_rows = groups.agg(F.count("*"), F.sum(count)).first()
    if n_groups <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(groups), key)
    is_hot = col(count) > n_rows / MAX_BROADCAST_KEYS
    hot_groups = broadcast(groups.filter(is_hot))
    return df.join(hot_groups, key).unionByName(
        df.join(hot_groups, key, "left_anti").join(groups.filter(~is_hot), key)
    )
