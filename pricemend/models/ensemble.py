"""Merge saved tree blocks into one standard MLlib model by combining the tables that MLlib persists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    expr,
    regexp_replace,
    when,
)

from pricemend.models.binning import Binning
from pricemend.models.boosting import TreeBlock
from pricemend.operators.reshape import union_all
from pricemend.session import run_concurrently
from pricemend.sources.workspace import create_local_df


def write_ensemble(
    spark: SparkSession,
    blocks: Sequence[TreeBlock],
    n_trees: int,
    binning: Binning,
    folder: str,
) -> None:
    """Save the first ``n_trees`` rounds to ``folder`` as a model that splits on feature values.

    Each primer tree is dropped, and its shift is added to the next tree.
    """
    blocks = [block for block in blocks if block.n_before < n_trees]
    trees_df, nodes_df = run_concurrently(
        spark,
        *(
            lambda table=table: _read_boosting_rounds(spark, blocks, table, n_trees)
            for table in ("treesMetadata", "data")
        ),
    )
    weights_df = trees_df.toDF("treeID", "metadata", "weight", "shift").select(
        "treeID", "weight"
    )
    upper_bounds_df = create_local_df(
        spark, enumerate(binning.ceilings()), "slot int, ceilings array<double>"
    )
    threshold = expr(
        "ceilings[greatest(int(floor(get(nodeData.split.leftCategoriesOrThreshold, 0))), 0)]"
    )
    node_data = (
        col("nodeData")
        .withField("prediction", expr("nodeData.prediction + shift / weight"))
        .withField("split.leftCategoriesOrThreshold", array_compact(array(threshold)))
    )
    # Both lookups are small enough to broadcast: one row per tree and one row per feature.
    joined_df = nodes_df.join(broadcast(weights_df), "treeID").join(
        broadcast(upper_bounds_df), expr("slot = nodeData.split.featureIndex"), "left"
    )
    metadata = regexp_replace("value", r'"numTrees":\d+', f'"numTrees":{n_trees}')
    run_concurrently(
        spark,
        lambda: joined_df.select("treeID", node_data.alias("nodeData")).write.parquet(
            f"{folder}/data"
        ),
        lambda: trees_df.drop("shift").write.parquet(f"{folder}/treesMetadata"),
        lambda: spark.read.text(f"{blocks[0].folder}/metadata")
        .select(metadata)
        .write.text(f"{folder}/metadata"),
    )


def _read_boosting_rounds(
    spark: SparkSession, blocks: Sequence[TreeBlock], table: str, n_trees: int
) -> DataFrame:
    """Union ``table`` across blocks, renumbering tree IDs (the first column) and adding each tree's ``shift``."""
    schema = spark.read.parquet(f"{blocks[0].folder}/{table}").schema
    id_col = schema.names[0]

    def read_block(block: TreeBlock) -> DataFrame:
        df = (
            spark.read.schema(schema)
            .parquet(f"{block.folder}/{table}")
            .filter(col(id_col) > 0)
        )
        shift = when(col(id_col) == 1, block.shift).otherwise(0.0)
        return df.withColumns(
            {id_col: col(id_col) + (block.n_before - 1), "shift": shift}
        )

    return union_all(map(read_block, blocks)).filter(col(id_col) < n_trees)
