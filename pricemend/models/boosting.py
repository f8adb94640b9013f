"""Gradient boosting with MLlib in blocks of trees, each fitted on the residuals of the previous blocks.

MLlib supports neither early-stopping patience nor warm starts. Each block is therefore a separate MLlib fit on
the current residuals, with primer rows so that shrinkage applies to every tree (see ``primer``). All rounds use
the same learning rate and bins, and residuals updated by the previous tree. No tree is fitted twice or after
the patience is exhausted, and an interrupted fit resumes after its last saved block.

MLlib stores each row as a vector of doubles and aggregates all features at every level. Above ``MAX_MLLIB_ROWS``,
the same blocks are grown from packed rows instead (see ``growing``), with different random samples.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Collection, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from pricemend.models import primer
from pricemend.models.batches import (
    SERIALIZED_BATCH_SCHEMA,
    impute_batches,
    deserialize_batches,
    serialize_batches,
)
from pricemend.models.binning import Binning, null_fill_value
from pricemend.models.cold_start import (
    build_imputation_exprs,
    is_plain,
    imputes_only_nulls,
    with_masked_copies,
)
from pricemend.models.growing import TreeGrower
from pricemend.models.packing import CHUNK_SCHEMA, PIECE_SCHEMA, FeaturePacking
from pricemend.models.saved_trees import read_trees, write_trees
from pricemend.models.settings import TierSettings
from pricemend.session import limit_codegen_method_size, run_concurrently
from pricemend.sources.files import mounted_path
from pricemend.sources.published import find_version, new_version
from pricemend.sources.workspace import (
    checkpoint,
    materialize,
    new_scratch_path,
    scratch_scope,
)

# These prices need high resolution. For other features, extra bins slow training and isolate outliers.
PRICE_FEATURES = (
    "model_price_median",
    "model_price_last",
    "item_price_min",
    "item_price_max",
    "price_before_discount",
)
FINE_BINS, COARSE_BINS = 255, 8

# The error has plateaued once its relative improvement over FLAT_ROUNDS rounds is below FLAT_GAIN.
FLAT_ROUNDS, FLAT_GAIN = 10, 0.01

MAX_MLLIB_ROWS = 100_000

_MAX_FEATURE_VALUE = 1e30

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredMatrix:
    """The labelled rows of a feature matrix, materialized as serialized ``batches`` with the given ``schema``."""

    batches: DataFrame
    schema: StructType
    mean_label: float
    n_fit: int
    n_early_stop: int
    digest: int

    @classmethod
    def of(
        cls, matrix: DataFrame, features: Sequence[str], label: str = "log_price"
    ) -> StoredMatrix:
        """Materialize a matrix with ``row_id``, ``is_early_stop``, feature and ``label`` columns."""
        feature_exprs = [
            f"if(abs(double({name})) < {_MAX_FEATURE_VALUE}, float({name}), NULL) AS {name}"
            for name in features
        ]
        keyed_df = matrix.selectExpr(
            "xxhash64(row_id) AS key",
            "is_early_stop",
            f"double({label}) AS label",
            *feature_exprs,
        )
        flagged_df = keyed_df.filter(isnotnull("label")).selectExpr(
            "key",
            "is_early_stop",
            "label",
            f"{is_plain(features)} AS is_plain",
            "xxhash64(*) AS digest",
            f"array({', '.join(features)}) AS numbers",
        )
        with limit_codegen_method_size(matrix.sparkSession):
            batches = materialize(
                flagged_df.mapInArrow(
                    lambda rows: serialize_batches(rows, features),
                    SERIALIZED_BATCH_SCHEMA,
                )
            )
        mean_label, n_fit, n_early_stop, digest = batches.selectExpr(
            "round(try_divide(sum(label_sum), sum(n_fit + n_early_stop)), 6)",
            "sum(n_fit)",
            "sum(n_early_stop)",
            "bit_xor(digest)",
        ).first()
        if not n_fit:
            raise ValueError("there is no row with a usable price to fit on")
        return cls(batches, keyed_df.schema, mean_label, n_fit, n_early_stop, digest)

    def rows(self, condition: str = "true") -> DataFrame:
        """Deserialize the batches that match ``condition`` into rows."""
        return (
            self.batches.filter(condition)
            .select("batch")
            .mapInArrow(deserialize_batches, self.schema)
        )

    def binned(
        self,
        features: Sequence[str],
        fine_bin_features: Collection[str] = PRICE_FEATURES,
    ) -> TrainingRows:
        """Impute and bin the rows for training on ``features``, which may be any subset of the stored features."""
        n_bins = {
            name: FINE_BINS if name in fine_bin_features else COARSE_BINS
            for name in features
        }
        with limit_codegen_method_size(self.batches.sparkSession):
            if self.n_fit > MAX_MLLIB_ROWS:
                binning = Binning.fit_stowed(self.batches, n_bins)
                plain_pieces, other_pieces = self._packed(binning)
                rows, chunks = plain_pieces.union(other_pieces), materialize(
                    _build_training_chunks(plain_pieces, other_pieces, binning)
                )
            else:
                binning = Binning.fit(self.rows(), n_bins)
                rows, chunks = (
                    materialize(binning.apply(self._filled(self.rows(), binning))),
                    None,
                )
        return TrainingRows(
            rows,
            binning,
            self.mean_label,
            self.n_fit,
            self.n_early_stop,
            self.digest,
            chunks,
        )

    def _packed(self, binning: Binning) -> tuple[DataFrame, DataFrame]:
        """Pack plain batches directly; expand only the rest into Spark rows to impute, pack and materialize them."""
        packing = FeaturePacking(binning.edges.values())
        mean_label = self.mean_label
        fill_values = {
            name: null_fill_value(median) for name, median in binning.medians.items()
        }
        fast_path_predicate = "is_plain" if imputes_only_nulls(fill_values) else "false"
        plain_pieces = self.batches.filter(fast_path_predicate).mapInArrow(
            lambda rows: packing.pack(
                impute_batches(deserialize_batches(rows), fill_values, mean_label)
            ),
            PIECE_SCHEMA,
        )
        imputed_df = self._filled(self.rows(f"NOT {fast_path_predicate}"), binning)
        return plain_pieces, materialize(
            imputed_df.mapInArrow(packing.pack, PIECE_SCHEMA)
        )

    def _filled(self, rows: DataFrame, binning: Binning) -> DataFrame:
        return with_masked_copies(rows, list(binning.medians)).selectExpr(
            "key",
            "CASE WHEN is_early_stop THEN 'early_stop' WHEN is_hidden THEN 'hidden' ELSE 'fit' END AS role",
            f"label - {self.mean_label!r}D AS label",
            *(
                f"{expr} AS {name}"
                for name, expr in build_imputation_exprs(binning.medians).items()
            ),
        )


@dataclass(frozen=True)
class TrainingRows:
    """A feature matrix that is imputed, binned and materialized once, and shared by all blocks of all tiers.

    Each row has a hashed ``key``, two bytes per feature in ``bins``, a ``label`` centred on ``mean_label``, and a
    ``role``: ``fit``, ``hidden`` or ``early_stop``. Above ``MAX_MLLIB_ROWS``, ``rows`` holds packed pieces
    and ``chunks`` holds the bundled form used to grow trees. ``digest`` is a checksum of all rows.
    """

    rows: DataFrame
    binning: Binning
    mean_label: float
    n_fit: int
    n_early_stop: int
    digest: int
    chunks: DataFrame | None

    @classmethod
    def assemble(
        cls,
        matrix: DataFrame,
        features: Sequence[str],
        label: str = "log_price",
        fine_bin_features: Collection[str] = PRICE_FEATURES,
    ) -> TrainingRows:
        """Prepare a matrix with ``row_id``, ``is_early_stop``, features and ``label``, dropping unlabelled rows."""
        return StoredMatrix.of(matrix, features, label).binned(
            features, fine_bin_features
        )

    @property
    def is_packed(self) -> bool:
        """Whether the rows are packed because there are too many for MLlib."""
        return self.chunks is not None

    def of_tier(self, settings: TierSettings) -> DataFrame:
        """Return the training and early-stopping rows for a tier with these ``settings``."""
        return (
            self.rows
            if settings.learns_unseen
            else self.rows.filter("role <> 'hidden'")
        )

    def laid_out(self, settings: TierSettings) -> DataFrame:
        """Return a tier's rows and primer rows with a ``weight`` column, partitioned for MLlib.

        MLlib samples by position within partitions. Partitioning and sorting by ``key`` makes the fit
        deterministic for the same rows and settings.
        """
        tier_df = self.of_tier(settings)
        primer_df = primer.build_primer_rows(
            tier_df.sparkSession, self.binning, self.n_fit, settings
        )
        rows = tier_df.withColumn("weight", lit(1.0)).unionByName(
            primer_df.withColumn("role", lit("primer"))
        )
        # Each task sends a full histogram per tree level, so scale the partition count sublinearly with the rows.
        n_partitions = math.ceil(math.sqrt(self.n_fit) / 128)
        return (
            rows.repartition(n_partitions, "key")
            .sortWithinPartitions("key", "role")
            .drop("key")
        )


@dataclass(frozen=True)
class TreeBlock:
    """A saved block of consecutive trees that split on bin indices.

    Tree 0, if present, only adds ``shift``. The rest are the ``n_trees`` rounds after round ``n_before``, and
    ``errors`` holds the early-stopping error after each round.
    """

    folder: str
    n_before: int
    n_trees: int
    shift: float
    errors: Sequence[float]


def fit_boosted_trees(
    training: TrainingRows, settings: TierSettings, progress_dir: str
) -> list[TreeBlock]:
    """Fit blocks until the patience or tree budget is exhausted. Without early-stopping rows, use the full budget.

    Blocks are saved under ``progress_dir`` and reused only by a fit with the same rows and settings.
    """
    fingerprint = hashlib.sha256(
        repr((training.digest, training.binning, settings)).encode()
    ).hexdigest()[:16]
    if training.is_packed:
        return _boost_packed(training, settings, f"{progress_dir}/{fingerprint}-packed")
    return _boost_with_mllib(training, settings, f"{progress_dir}/{fingerprint}")


def _build_training_chunks(
    plain_pieces: DataFrame, other_pieces: DataFrame, binning: Binning
) -> DataFrame:
    """Build chunks, separating masked copies because their bin combinations would fragment the other rows' bundles."""
    spark = plain_pieces.sparkSession
    packing = FeaturePacking(binning.edges.values())
    spill_dir = mounted_path(spark, new_scratch_path(spark))

    def build_chunks(pieces: DataFrame, is_hidden: bool) -> DataFrame:
        return pieces.mapInArrow(
            lambda rows: packing.stored(rows, is_hidden, spill_dir), CHUNK_SCHEMA
        )

    # Rebalance because an input split usually has too few of these rows to fill a chunk.
    unmasked_pieces, masked_pieces = (
        other_pieces.filter(f"role {operator} 'hidden'").hint("rebalance")
        for operator in ("<>", "=")
    )
    return (
        build_chunks(unmasked_pieces, False)
        .union(build_chunks(masked_pieces, True))
        .union(build_chunks(plain_pieces, False))
    )


def _boost_packed(
    training: TrainingRows, settings: TierSettings, folder: str
) -> list[TreeBlock]:
    spark, blocks = training.rows.sparkSession, []
    chunks = (
        training.chunks
        if settings.learns_unseen
        else training.chunks.filter("NOT is_hidden")
    )
    with closing(
        TreeGrower(chunks, training.n_fit, training.binning, settings)
    ) as grower:
        while block_size := next_block_size(
            error_curve(blocks), n_done := grower.n_done, settings
        ):
            block_dir = f"{folder}/from_round={n_done + 1:06d}"
            if version := find_version(spark, block_dir):
                grower.skip(read_trees(spark, f"{version.folder}/trees"))
            else:
                trees, losses = grower.grow(block_size)
                errors = (
                    [loss / training.n_early_stop for loss in losses]
                    if training.n_early_stop
                    else []
                )
                with new_version(spark, block_dir) as version:
                    write_trees(
                        spark,
                        trees,
                        len(training.binning.edges),
                        f"{version.folder}/trees",
                    )
                    version.notes = {"shift": 0.0, "errors": errors}
            blocks.append(
                TreeBlock(
                    f"{version.folder}/trees", n_done, block_size, **version.notes
                )
            )
            _log.info(
                "%d rounds fitted, lowest error %s",
                grower.n_done,
                min(error_curve(blocks), default=None),
            )
    return blocks


def _boost_with_mllib(
    training: TrainingRows, settings: TierSettings, folder: str
) -> list[TreeBlock]:
    spark = training.rows.sparkSession
    rows = training.laid_out(settings)
    last_checkpoint = None
    blocks = []
    n_done = 0
    with scratch_scope(spark):
        while block_size := next_block_size(error_curve(blocks), n_done, settings):
            block_dir = f"{folder}/from_round={n_done + 1:06d}"
            if version := find_version(spark, block_dir):
                model = GBTRegressionModel.load(f"{version.folder}/trees")
            else:
                # Truncate the lineage, which is sent with every task in the block's hundreds of passes.
                rows = last_checkpoint = checkpoint(rows, replacing=last_checkpoint)
                model = _fit_block(rows, training.binning, settings, n_done, block_size)
                with new_version(spark, block_dir) as version:
                    version.notes = _save_and_evaluate(
                        model, f"{version.folder}/trees", rows, training, settings
                    )
            blocks.append(
                TreeBlock(
                    f"{version.folder}/trees", n_done, block_size, **version.notes
                )
            )
            rows, n_done = _with_residuals(rows, model), n_done + block_size
            _log.info(
                "%d rounds fitted, lowest error %s",
                n_done,
                min(error_curve(blocks), default=None),
            )
    return blocks


def error_curve(blocks: Sequence[TreeBlock]) -> tuple[float, ...]:
    """Return the early-stopping error after each fitted round."""
    return tuple(error for block in blocks for error in block.errors)


def best_round(curve: Sequence[float]) -> int:
    """Return the earliest round (1-based) with the lowest error."""
    return curve.index(min(curve)) + 1


def has_plateaued(curve: Sequence[float]) -> bool:
    """Return whether the relative improvement over the last ``FLAT_ROUNDS`` rounds is at most ``FLAT_GAIN``."""
    return min(curve) >= (1 - FLAT_GAIN) * min(curve[:-FLAT_ROUNDS], default=math.inf)


def current_tree_budget(curve: Sequence[float], settings: TierSettings) -> int:
    """Return the tree budget, extended by ``FLAT_ROUNDS`` each time it was reached before the error plateaued.

    Larger datasets support more trees, so no fixed budget suits every history.
    """
    budget = settings.tree_budget
    while (
        budget < settings.renew_up_to
        and budget <= len(curve)
        and not has_plateaued(curve[:budget])
    ):
        budget = min(budget + FLAT_ROUNDS, settings.renew_up_to)
    return budget


def next_block_size(curve: Sequence[float], n_done: int, settings: TierSettings) -> int:
    """Return the next block's size, limited to rounds that are certain to be needed, or 0 if training is done."""
    best = best_round(curve) if curve else n_done + 1
    return min(
        settings.block_trees,
        current_tree_budget(curve, settings) - n_done,
        best + settings.patience - n_done,
    )


def _fit_block(
    rows: DataFrame, binning: Binning, settings: TierSettings, n_done: int, n_trees: int
) -> GBTRegressionModel:
    regressor = GBTRegressor(
        weightCol="weight",
        maxIter=1 + n_trees,
        # MLlib fits its trees to twice the residual.
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.max_depth,
        maxBins=primer.required_max_bins(binning, settings),
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        # MLlib adds the tree index to the seed, so a round samples the same rows and features in any block.
        seed=settings.seed + n_done,
        checkpointInterval=5,
    )
    return regressor.fit(_with_vectors(rows.filter("role <> 'early_stop'")))


def _save_and_evaluate(
    model: GBTRegressionModel,
    folder: str,
    rows: DataFrame,
    training: TrainingRows,
    settings: TierSettings,
) -> dict:
    def compute_errors() -> list[float]:
        early_stop_df = _with_vectors(rows.filter("role = 'early_stop'"))
        return (
            list(model.evaluateEachIteration(early_stop_df, settings.stopping_loss))[1:]
            if training.n_early_stop
            else []
        )

    _, shift, curve = run_concurrently(
        rows.sparkSession,
        lambda: model.write().save(folder),
        lambda: primer.compute_primer_shift(model, training.binning),
        compute_errors,
    )
    return {"shift": shift, "errors": curve}


def _with_vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "features", array_to_vector(col("bins").cast("array<double>"))
    )


def _with_residuals(rows: DataFrame, model: GBTRegressionModel) -> DataFrame:
    """Replace labels with the residuals of ``model``. Primer rows keep their labels so they can be reused."""
    label = F.expr("if(role = 'primer', label, label - prediction)")
    return (
        model.transform(_with_vectors(rows))
        .withColumn("label", label)
        .select(rows.columns)
    )
