"""A model tier: an intercept plus Spark MLlib gradient-boosted trees that predict ln(1 + price)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pricemend.models.boosting import (
    TrainingRows,
    best_round,
    fit_boosted_trees,
    error_curve,
    current_tree_budget,
)
from pricemend.models.cold_start import build_imputation_exprs
from pricemend.models.ensemble import write_ensemble
from pricemend.models.settings import TierSettings
from pricemend.schema import require_columns
from pricemend.sources.published import Version, current_version, new_version

# Increment whenever a change would make the same saved trees produce a different score.
FORMAT_VERSION = 3


@dataclass(frozen=True)
class Tier:
    """Saved trees and the metadata needed for scoring; a score is ``mean_label`` plus the trees' prediction.

    ``medians`` maps each feature, in order, to its training median, and ``curve`` is the
    early-stopping error after each fitted round. The tree budget in ``settings`` includes any extensions.
    """

    trees: GBTRegressionModel
    trees_folder: str
    medians: Mapping[str, float]
    mean_label: float
    settings: TierSettings
    curve: tuple[float, ...]

    @classmethod
    def fit(
        cls, training_data: TrainingRows, settings: TierSettings, root: str
    ) -> Tier:
        """Train with squared loss and publish the rounds up to the lowest early-stopping error to ``root``.

        An interrupted fit resumes from its checkpoint under ``root/progress``.
        """
        spark = training_data.rows.sparkSession
        blocks = fit_boosted_trees(training_data, settings, f"{root}/progress")
        curve = error_curve(blocks)
        n_rounds = best_round(curve) if curve else settings.tree_budget
        with new_version(spark, root) as version:
            write_ensemble(
                spark,
                blocks,
                n_rounds,
                training_data.binning,
                f"{version.folder}/trees",
            )
            version.notes = {
                "format": FORMAT_VERSION,
                "features": list(training_data.binning.medians),
                "medians": list(training_data.binning.medians.values()),
                "mean_label": training_data.mean_label,
                "settings": asdict(
                    replace(settings, tree_budget=current_tree_budget(curve, settings))
                ),
                "curve": curve,
            }
        return cls._saved_as(version)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Tier:
        """Load the latest tier published to ``root``."""
        return cls._saved_as(current_version(spark, root))

    @classmethod
    def _saved_as(cls, version: Version) -> Tier:
        metadata = version.notes
        trees_folder = f"{version.folder}/trees"
        if metadata.get("format") != FORMAT_VERSION:
            raise ValueError(
                f"the tier at {version.folder} was saved in another format; fit it again"
            )
        medians = dict(zip(metadata["features"], metadata["medians"]))
        settings = TierSettings(**metadata["settings"])
        trees = GBTRegressionModel.load(trees_folder)
        return cls(
            trees,
            trees_folder,
            medians,
            metadata["mean_label"],
            settings,
            tuple(metadata["curve"]),
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in feature-index order."""
        return tuple(self.medians)

    def score(self, df: DataFrame, output_col: str, leaf_col: str = "") -> DataFrame:
        """Add the predicted ln(1 + price) as ``output_col``. Null features are imputed as described in ``cold_start``.

        ``leaf_col`` names an optional extra column with the row's leaf index in each tree.
        """
        return self.score_inputs(df, self.inputs(df), output_col, leaf_col)

    def inputs(self, df: DataFrame) -> Column:
        """Return the model's input for each row of ``df`` as an array column of imputed features."""
        require_columns(df, self.features, "the fitted tier")
        return expr(
            f"array({', '.join(build_imputation_exprs(self.medians).values())})"
        )

    def score_inputs(
        self, df: DataFrame, inputs: Column, output_col: str, leaf_col: str = ""
    ) -> DataFrame:
        """Add predictions like ``score``, taking the features from the array column ``inputs``."""
        trees = self.trees
        param_map = {
            trees.featuresCol: "_features",
            trees.predictionCol: output_col,
            trees.leafCol: leaf_col,
        }
        scored_df = trees.transform(
            df.withColumn("_features", array_to_vector(inputs)), param_map
        )
        return scored_df.withColumn(output_col, self.mean_label + col(output_col)).drop(
            "_features"
        )
