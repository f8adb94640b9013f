"""Pipeline from raw documents to binary token shards: filter, deduplicate, decontaminate, mix and write.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet tables
``documents``, ``labels`` and ``benchmark``. All stages except the last preserve the columns of ``docs``.
Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricemend.llm import curriculum, decontamination, jaccard_join, quality
from pricemend.llm.frames import filter_by_ids, bucket_by_storage_order, stage
from pricemend.llm.queries import (
    train_quality_classifier,
    extract_quality_features,
    publish_shards,
    read_table,
    round_robin_schedule,
)
from pricemend.sources.workspace import new_shared_path

CURRICULUM_PHASES = 16


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier trained on its labelled rows. Without labels, keep all rows.

    Duplicate rows each count in training, and are either all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels")
    return quality.filter_by_quality_score(
        docs,
        train_quality_classifier(
            extract_quality_features(filter_by_ids(docs, labels, keep=True)), labels
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact or near duplicates. Rows with null ids are kept."""
    return jaccard_join.deduplicate_by_similarity(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for ids whose text contains a benchmark passage. Null ids and other duplicates are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times according to the source mix, in curriculum order.

    Null is treated as its own source, duplicate rows count as separate documents, and documents with no
    words are excluded.
    """
    return curriculum.mix_documents(
        docs, curriculum.word_count(col("text")), round_robin_schedule(docs)
    )


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, as shuffled token shards and return the shard index.

    ``docs`` is split by storage order into ``CURRICULUM_PHASES`` phases, each shuffled independently,
    so a trainer reading the shards sequentially sees the sources in their scheduled order.
    """
    return publish_shards(
        bucket_by_storage_order(
            docs.select("doc_id", "text"), "phase", CURRICULUM_PHASES
        ),
        col("phase"),
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate_documents),
    ("mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping the output of each under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_shared_path(spark, "corpus-pipeline")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), f"{checkpoint_dir}/{stage_name}")
    return docs
