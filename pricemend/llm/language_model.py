"""Score texts with a hidden Markov language model trained on the corpus itself.

A text is tokenized into its words, with A-Z lower-cased, plus one end token. Each frequent token gets
its own symbol. All others are pooled into classes by suffix, and within its class a token is weighted
by its training count plus one, with one unknown token per class. This keeps the emission tables at a
fixed size, while the counts cover the whole vocabulary and stay in a DataFrame.

Every Baum-Welch iteration reads all training texts in full: tasks sum the expected counts of their
partition, and Spark aggregates the partial sums. Tokens are identified by 64-bit keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
)

from pricemend.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_by_weight,
    from_binary,
    rebatch_by_text_size,
    split_by_text_size,
    to_binary,
    to_lists,
)
from pricemend.llm.frames import select_ids_and_texts, stage, sum_over_partitions
from pricemend.llm.hidden_markov import HiddenMarkovModel
from pricemend.llm.words import Words, segment_sums
from pricemend.sources.workspace import scratch_scope

# The lowest byte of a token's key is its suffix class.
_N_CLASSES = 256
_END_KEY = 0
_CHUNK_BYTES = 6 << 20
_TOKENS_PER_BATCH = 1 << 19
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class ModelSettings:
    """Training settings. Up to ``max_symbols`` tokens seen at least ``min_symbol_count`` times get their own emissions.

    Training stops once the gain per iteration, in log10 likelihood per token, is decreasing and below ``tolerance``,
    or after ``max_iterations``. The counts of up to ``max_local_tokens`` tokens are sent to the tasks and the rest
    are joined, which affects only the execution plan.
    """

    n_states: int = 8
    max_iterations: int = 8
    tolerance: float = 0.005
    max_symbols: int = 30_000
    min_symbol_count: int = 5
    seed: int = 0
    max_local_tokens: int = 1_000_000


@dataclass(frozen=True)
class FrequentTokens:
    """The most frequent token ``keys`` and their ``counts``, descending; the first ``n_own`` have their own symbols."""

    keys: np.ndarray
    counts: np.ndarray
    n_own: int

    def encode(self, batches: Batches) -> Iterator[tuple]:
        """Yield batches of texts with their token offsets, keys, symbols and counts (0 for unlisted tokens)."""
        index = pd.Index(self.keys)
        counts = np.append(self.counts, 0)
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            keys, offsets = token_keys(batch["text"])
            ranks = index.get_indexer(keys)
            symbols = np.where(
                (ranks >= 0) & (ranks < self.n_own),
                _N_CLASSES + ranks,
                keys & (_N_CLASSES - 1),
            )
            yield batch, offsets, keys, symbols.astype(self.symbol_type), counts[ranks]

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest dtype that can hold every symbol."""
        return np.min_scalar_type(_N_CLASSES + self.n_own)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``vocabulary`` holds the ``count`` per training token ``key``; ``weights`` is per symbol.

    ``curve`` is the mean log10 probability of a training symbol before each iteration.
    """

    states: HiddenMarkovModel
    weights: np.ndarray
    frequent: FrequentTokens
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    curve: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under a unigram
        model with add-one smoothing. ``n_known`` counts the tokens seen in training. A null or blank text has
        only the end token. Null ids and duplicate rows pass through, other columns are ignored, and empty
        input returns no rows.
        """
        scored = stage(
            self._score_in_tasks(select_ids_and_texts(docs)).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        rare_counts = scored.select("row", explode("rare_keys").alias("key")).join(
            self.vocabulary, "key"
        )
        rare_counts = rare_counts.groupBy("row").agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
        log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
        return scored.join(rare_counts, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
            (
                log_counts
                - col("n_tokens") * math.log10(self.n_tokens + self.n_distinct + 1)
            ).alias("base_score"),
            (log_counts + col("log_per_weight")).alias("score"),
        )

    def _score_in_tasks(self, docs: DataFrame) -> DataFrame:
        """Compute all score terms except the counts of rare tokens, whose keys are returned for a later join."""
        hmm = self.states
        frequent = self.frequent
        log_weights = np.log10(self.weights)

        def score_partition(batches: Batches) -> Batches:
            for batch, offsets, keys, symbols, counts in frequent.encode(batches):
                n_rare = segment_sums(counts == 0, offsets)
                log_likelihoods = hmm.log10_likelihoods(symbols, offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "n_frequent": np.diff(offsets) - n_rare,
                        "log_counts": segment_sums(np.log10(counts + 1), offsets),
                        "log_per_weight": log_likelihoods
                        - segment_sums(log_weights[symbols], offsets),
                        "rare_keys": to_lists(
                            keys[counts == 0], lengths_to_offsets(n_rare)
                        ),
                    }
                )

        return docs.mapInArrow(
            score_partition,
            "doc_id long, n_tokens long, n_frequent long, log_counts double, log_per_weight double, "
            "rare_keys array<long>",
        )


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Fit a model on the full texts of ``docs``. Duplicate rows count each time, and the input may be empty."""
    docs = select_ids_and_texts(docs).select("text")
    vocabulary = stage(_count_tokens(docs))
    frequent = _frequent_tokens(vocabulary, settings)
    symbol_tokens = FrequentTokens(
        frequent.keys[: frequent.n_own],
        frequent.counts[: frequent.n_own],
        frequent.n_own,
    )

    class_stats = (
        vocabulary.groupBy(pmod("key", lit(_N_CLASSES)))
        .agg(F.sum("count"), count("*"))
        .collect()
    )
    class_ids, token_counts, distinct_counts = (
        np.array(class_stats, np.int64).reshape(-1, 3).T
    )
    n_tokens = int(token_counts.sum())
    n_distinct = int(distinct_counts.sum())
    class_weights = np.ones(_N_CLASSES)
    class_weights[class_ids] += token_counts + distinct_counts
    np.subtract.at(
        class_weights, symbol_tokens.keys % _N_CLASSES, symbol_tokens.counts + 1
    )
    weights = np.append(class_weights, symbol_tokens.counts + 1)

    unigram_probs = weights / weights.sum()
    hmm = HiddenMarkovModel.random(unigram_probs, settings.n_states, settings.seed)
    curve = []
    with scratch_scope(docs.sparkSession):
        sequences = stage(_encode_sequences(docs, symbol_tokens))
        while len(curve) < settings.max_iterations and not has_converged(
            curve, settings.tolerance
        ):
            counts, log_probability = _expected_counts(
                sequences, hmm, symbol_tokens.symbol_type
            )
            hmm = HiddenMarkovModel.estimate(counts, unigram_probs)
            curve.append(log_probability / max(n_tokens, 1))
    return LanguageModel(
        hmm, weights, frequent, vocabulary, n_tokens, n_distinct, tuple(curve)
    )


def has_converged(curve: Sequence[float], tolerance: float) -> bool:
    """Return whether the last gain is small and decreasing. Early gains are also small, until the states diverge."""
    return len(curve) > 2 and curve[-1] - curve[-2] <= min(
        tolerance, curve[-2] - curve[-3]
    )


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token keys of all texts, and the offsets of each text."""
    keys, lengths = [], []
    for start, end in split_by_text_size(texts):
        words = Words.of(pc.ascii_lower(texts[start:end]))
        hashes = words.hashes()
        last_byte = words.data[words.ends - 1]
        prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
        word_keys = (hashes << np.uint64(8)) | (last_byte + prev_byte * np.uint8(37))
        keys.append(np.insert(word_keys.view(np.int64), words.bounds[1:], _END_KEY))
        lengths.append(words.counts() + 1)
    return np.concatenate(keys), lengths_to_offsets(np.concatenate(lengths))


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, 3 * _CHUNK_BYTES):
            yield pa.record_batch(
                list(np.unique(token_keys(batch["text"])[0], return_counts=True)),
                ["key", "count"],
            )

    return (
        docs.mapInArrow(count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _frequent_tokens(vocabulary: DataFrame, settings: ModelSettings) -> FrequentTokens:
    """Collect the most frequent tokens, using a count histogram to find each cutoff without a global sort."""
    bins = vocabulary.groupBy(floor(log2("count") * _BINS_PER_DOUBLING)).agg(
        F.min("count"), count("*")
    )
    _, min_counts, bin_sizes = (
        np.array(sorted(bins.collect(), reverse=True), np.int64).reshape(-1, 3).T
    )

    def find_cutoff(limit: int) -> int:
        return int(
            min_counts[np.cumsum(bin_sizes) <= limit].min(
                initial=np.iinfo(np.int64).max
            )
        )

    symbol_cutoff = max(find_cutoff(settings.max_symbols), settings.min_symbol_count)
    top_tokens = vocabulary.where(
        col("count") >= min(symbol_cutoff, find_cutoff(settings.max_local_tokens))
    ).toArrow()
    keys, counts = (
        column.to_numpy()
        for column in top_tokens.sort_by(
            [("count", "descending"), ("key", "ascending")]
        )
    )
    return FrequentTokens(keys, counts, int((counts >= symbol_cutoff).sum()))


def _encode_sequences(docs: DataFrame, symbol_tokens: FrequentTokens) -> DataFrame:
    def encode_partition(batches: Batches) -> Batches:
        for _, offsets, _, symbols, _ in symbol_tokens.encode(batches):
            yield pa.record_batch({"symbols": to_binary(symbols, offsets)})

    return docs.mapInArrow(encode_partition, "symbols binary")


def _expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel, dtype: np.dtype
) -> tuple[np.ndarray, float]:
    def compute_partial_counts(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            symbols, offsets = from_binary(batch["symbols"], dtype)
            for start, end in split_by_weight(np.diff(offsets), _TOKENS_PER_BATCH):
                chunk = offsets[start : end + 1]
                yield np.append(
                    *hmm.expected_counts(
                        symbols[chunk[0] : chunk[-1]], chunk - chunk[0]
                    )
                )

    totals = sum_over_partitions(
        sequences, compute_partial_counts, math.prod(hmm.counts_shape) + 1
    )
    return totals[:-1].reshape(hmm.counts_shape), float(totals[-1])
