"""Predefined corpus jobs over a directory of Parquet tables; each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text). Each ``*_SQL`` constant is a DuckDB
reference query for the function above it, and the tests compare their results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
)

from pricemend.llm import (
    curriculum,
    decontamination,
    quality,
    repeated_passages,
    token_shards,
)
from pricemend.llm.common_lines import drop_common_lines
from pricemend.llm.exact_duplicates import group_exact_duplicates, remove_whitespace
from pricemend.llm.frames import with_global_index, stage
from pricemend.llm.jaccard_join import count_links
from pricemend.llm.language_model import fit_language_model
from pricemend.llm.perspectives import render_perspectives
from pricemend.llm.token_counts import count_tokens
from pricemend.llm.vocabularies import read_ranks, read_word_pieces, vocabulary_file
from pricemend.sources.workspace import new_shared_path, new_scratch_path, scratch_scope

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"

# Weights at the start, middle and end of training: decreasing, peaking and increasing, with means 1, 2 and 3.
WEIGHT_SCHEDULES = ((1.5, 1.0, 0.5), (1.5, 2.5, 1.5), (2.0, 3.0, 4.0))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of ``n_folds`` assigned by hashing ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds == 2


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` used by the quality classifier."""
    return docs.select(
        "doc_id", quality.text_statistics(col("text")).alias("statistics")
    )


def train_quality_classifier(
    statistics: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit the classifier on ``extract_quality_features`` output, excluding the held-out quarter of the labels."""
    train_labels = labels.filter(~is_held_out(4)).select(
        "doc_id", col("quality").alias("label")
    )
    return quality.fit_quality_model(statistics.join(train_labels, "doc_id"))


def round_robin_schedule(docs: DataFrame) -> DataFrame:
    """Assign ``WEIGHT_SCHEDULES`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_global_index(
        docs.select("source").distinct(), "rank", asc_nulls_last("source")
    )
    schedules = array(*(lit(list(weights)) for weights in WEIGHT_SCHEDULES))
    return sources.select(
        "source", schedules[col("rank") % len(WEIGHT_SCHEDULES)].alias("weights")
    )


def publish_shards(docs: DataFrame, phase: Column | None = None) -> DataFrame:
    """Write ``docs`` as token shards to a new folder under ``spark.checkpoint.dir``; return their index."""
    spark = docs.sparkSession
    root = new_shared_path(spark, "token-shards")
    shards = token_shards.write_shards(
        docs, root, read_ranks(vocabulary_file(BYTE_PAIR_VOCABULARY)), phase=phase
    )
    return token_shards.read_index(spark, root).withColumn("folder", lit(shards.folder))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, holding out a quarter of the labels."""
    statistics = stage(
        extract_quality_features(read_table(spark, data_dir, "documents"))
    )
    model = train_quality_classifier(statistics, read_table(spark, data_dir, "labels"))
    score = model.score(col("statistics")).alias("score")
    scored = statistics.select("doc_id", is_held_out(4).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary token shards and return the location of every sequence."""
    return publish_shards(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace; keep the longest, breaking ties by smallest id."""
    text = coalesce("text", lit(""))
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"), remove_whitespace(text), length(text)
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM bare WINDOW best_first AS (PARTITION BY content ORDER BY n DESC, doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or approximate match of a benchmark passage, with its location."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contamination(docs, matches)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, its link count, and whether it is kept."""
    clusters = count_links(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per speaker, with that speaker as the assistant and a matching loss mask."""
    return render_perspectives(
        read_table(spark, data_dir, "conversations"), speaker="role"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(7)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily tokenized word pieces in each document."""
    vocabulary = read_word_pieces(vocabulary_file(WORD_PIECE_VOCABULARY))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that duplicate an earlier passage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = repeated_passages.remove_repeats(
        docs, repeated_passages.find_repeats(docs)
    )
    return cleaned.select(
        "doc_id", "shares_passage", "n_removed_words", "removed_spans", "text"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions in a corpus-sized data mix."""
    size = curriculum.word_count(col("text")).alias("size")
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        docs = stage(
            read_table(spark, data_dir, "documents").select("doc_id", "source", size)
        )
        mix_plan = curriculum.plan_mix(docs, col("size"), round_robin_schedule(docs))
        mix_plan = stage(mix_plan.withColumn("row", monotonically_increasing_id()))
        samples = curriculum.assign_training_positions(
            mix_plan.select("row", "doc_id", "size", "times")
        )
        sample_totals = samples.groupBy("row").agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
        )
        result = mix_plan.join(sample_totals, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            coalesce("positions", array()).alias("positions"),
        )
        return stage(result, output_path)


def common_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a hash of the remaining text."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", n_dropped, sha2("text", 256).alias("kept_sha256")
    )


COMMON_LINE_COUNTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_common FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE is_common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT is_common), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
