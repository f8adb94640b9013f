"""Group spelling variants using a sorted permuterm index (Garfield, 1976).

A word ``a x b`` with the terminator ``$`` has the rotation ``b $ a x``, which ends in the letter ``x``. In sorted
order, the range with the prefix ``b $ a`` and at most one more letter therefore contains every word obtained by
substituting or deleting ``x``. The alphabet size bounds the size of a range. A single scan finds each word's
neighbour count and most frequent neighbour within the range, without generating all pairs.

Words are shuffled as their rank by descending count, so the cost of a very long word stays linear in its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    when,
)

from pricemend.llm.components import connected_components
from pricemend.llm.frames import (
    select_ids_and_texts,
    with_global_index,
    get_shuffle_partitions,
    stage,
)
from pricemend.llm.plain_text import lower_ascii
from pricemend.llm.records import Records, map_records
from pricemend.sources.workspace import new_scratch_path, scratch_scope

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

# Neither byte occurs in UTF-8.
_TERMINATOR, _DIGEST_MARK = b"\xff", b"\xfe"
_MAX_SIDE_BYTES = 48
# The type of ending after a rotation's prefix. Deleting either of two identical adjacent letters gives the same word.
_NOTHING, _LETTER, _REPEATED_LETTER = range(3)


@dataclass(frozen=True)
class SpellingSettings:
    """Grouping thresholds. Words need at least ``min_length`` code points and ``min_count`` occurrences.

    A neighbour qualifies as a word's canonical form if it occurs at least ``min_ratio`` times as often.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2

    def __post_init__(self) -> None:
        if self.min_ratio <= 1:
            raise ValueError(
                "min_ratio must be above 1, or two words could be each other's form"
            )


def word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in the full texts, with A-Z lowercased.

    Null and empty texts yield no rows, null ids pass through, and duplicate rows are not deduplicated.
    """
    words = regexp_extract_all(lower_ascii(col("text")), lit(pattern), 0)
    return select_ids_and_texts(docs).select("doc_id", explode(words).alias("word"))


def group_spellings(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return ``form``, ``root``, the count ``n``, ``n_near`` and ``form_n`` per distinct ``word`` in ``occurrences``.

    Neighbours are words at Levenshtein distance 1, measured in code points. ``form`` is the most frequent
    neighbour, with ties broken by code point order, or null if it does not meet ``min_ratio``. Following ``form``
    transitively gives the ``root``; a word with no form is its own root. Words that share a root make up a group.
    Null words and other columns are ignored, word length is unbounded, and empty input returns no rows.
    """
    spark = occurrences.sparkSession
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        eligible_words = occurrences.select("word").filter(
            length("word") >= settings.min_length
        )
        counts = (
            eligible_words.groupBy("word")
            .agg(count("*").alias("n"))
            .filter(col("n") >= settings.min_count)
        )
        words = stage(with_global_index(stage(counts), "rank", desc("n"), "word"))
        with_neighbours = words.join(
            _find_neighbours(_explode_rotations(words)), "rank", "left"
        )
        forms = words.selectExpr("rank AS nearest", "word AS form", "n AS form_n")
        # Join words without neighbours to themselves to avoid skew from null join keys.
        candidates = stage(
            with_neighbours.withColumn("nearest", coalesce("nearest", "rank")).join(
                forms, "nearest"
            )
        )

        has_form = col("form_n") >= col("n") * settings.min_ratio
        # A form always ranks before its variants, so the root has the minimum rank in its connected component.
        roots = connected_components(
            candidates.filter(has_form).select("rank", "nearest")
        ).toDF("rank", "root_rank")
        with_roots = candidates.join(roots, "rank", "left").withColumn(
            "root_rank", coalesce("root_rank", "rank")
        )
        grouped = with_roots.join(
            words.selectExpr("rank AS root_rank", "word AS root"), "root_rank"
        ).select(
            "word",
            when(has_form, col("form")).alias("form"),
            "root",
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(has_form, col("form_n")).alias("form_n"),
        )
        return stage(grouped, result_path)


def generate_rotations(word: str) -> Iterator[tuple[bytes, int]]:
    """Yield (prefix, ending type) for each rotation of the terminated ``word``, with and without its last letter.

    If either side of the terminator gets too long, it is hashed. Words that share the side get the same digest.
    """
    letters = [letter.encode() for letter in word]
    heads = accumulate(
        letters, lambda acc, letter: _hash_if_long(acc + letter), initial=b""
    )
    tails = list(
        accumulate(
            reversed(letters),
            lambda acc, letter: _hash_if_long(letter + acc),
            initial=_TERMINATOR,
        )
    )[::-1]
    for pos, head in enumerate(heads):
        yield tails[pos] + head, _NOTHING
        if pos < len(word):
            yield tails[pos + 1] + head, (
                _REPEATED_LETTER if pos and word[pos - 1] == word[pos] else _LETTER
            )


def _hash_if_long(affix: bytes) -> bytes:
    return (
        affix
        if len(affix) <= _MAX_SIDE_BYTES
        else _DIGEST_MARK + hashlib.blake2b(affix, digest_size=16).digest()
    )


def _explode_rotations(words: DataFrame) -> DataFrame:
    def emit_rotations(ranked_words: Records) -> Records:
        return (
            (prefix, ending, rank)
            for word, rank in ranked_words
            for prefix, ending in generate_rotations(word)
        )

    # The word table is much smaller than its rotations, so Spark would use too few tasks without a repartition.
    partitioned = words.select("word", "rank").repartition(
        get_shuffle_partitions(words.sparkSession), "rank"
    )
    return map_records(
        partitioned, emit_rotations, "prefix binary, ending byte, rank long"
    )


def _find_neighbours(rotations: DataFrame) -> DataFrame:
    """For each ``rank`` with neighbours, return their count as ``n_near`` and their minimum rank as ``nearest``."""
    rank = col("rank")
    ending = col("ending")
    prefix_window = Window.partitionBy("prefix")
    is_shorter = ending == _NOTHING
    is_deletable = ending == _LETTER
    aggregates = {
        "n_words": count("*"),
        "n_longer": count_if(~is_shorter),
        "n_deletable": count_if(is_deletable),
        "first": F.min(rank),
    }
    sorted_rotations = rotations.repartitionByRange("prefix").sortWithinPartitions(
        "prefix"
    )
    shared_prefixes = sorted_rotations.withColumns(
        {name: agg.over(prefix_window) for name, agg in aggregates.items()}
    ).filter("n_words > 1")
    second_rank = F.min(when(rank > col("first"), rank)).over(prefix_window)
    n_others = when(is_deletable, col("n_words")).otherwise(col("n_longer")) - 1
    neighbours = shared_prefixes.select(
        rank,
        when(is_shorter, col("n_deletable")).otherwise(n_others).alias("n_near"),
        when(rank == col("first"), second_rank)
        .otherwise(col("first"))
        .alias("nearest"),
    )
    return neighbours.groupBy(rank).agg(
        F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")
    )
